-- Column summaries of the five extracts with exact, interpolated quartiles.
SELECT 'store_sales' AS dataset, 'id' AS column_name, count("id") AS count, count(*) - count("id") AS null_count, CAST(avg("id") AS DOUBLE) AS mean, stddev_samp("id") AS std, CAST(min("id") AS VARCHAR) AS min, quantile_cont("id", 0.25) AS q25, quantile_cont("id", 0.5) AS median, quantile_cont("id", 0.75) AS q75, CAST(max("id") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'store_sales' AS dataset, 'date' AS column_name, count("date") AS count, count(*) - count("date") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("date") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("date") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'store_sales' AS dataset, 'store_nbr' AS column_name, count("store_nbr") AS count, count(*) - count("store_nbr") AS null_count, CAST(avg("store_nbr") AS DOUBLE) AS mean, stddev_samp("store_nbr") AS std, CAST(min("store_nbr") AS VARCHAR) AS min, quantile_cont("store_nbr", 0.25) AS q25, quantile_cont("store_nbr", 0.5) AS median, quantile_cont("store_nbr", 0.75) AS q75, CAST(max("store_nbr") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'store_sales' AS dataset, 'family' AS column_name, count("family") AS count, count(*) - count("family") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("family") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("family") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'store_sales' AS dataset, 'sales' AS column_name, count("sales") AS count, count(*) - count("sales") AS null_count, CAST(avg("sales") AS DOUBLE) AS mean, stddev_samp("sales") AS std, CAST(min("sales") AS VARCHAR) AS min, quantile_cont("sales", 0.25) AS q25, quantile_cont("sales", 0.5) AS median, quantile_cont("sales", 0.75) AS q75, CAST(max("sales") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'store_sales' AS dataset, 'onpromotion' AS column_name, count("onpromotion") AS count, count(*) - count("onpromotion") AS null_count, CAST(avg("onpromotion") AS DOUBLE) AS mean, stddev_samp("onpromotion") AS std, CAST(min("onpromotion") AS VARCHAR) AS min, quantile_cont("onpromotion", 0.25) AS q25, quantile_cont("onpromotion", 0.5) AS median, quantile_cont("onpromotion", 0.75) AS q75, CAST(max("onpromotion") AS VARCHAR) AS max FROM store_sales
UNION ALL
SELECT 'stores' AS dataset, 'store_nbr' AS column_name, count("store_nbr") AS count, count(*) - count("store_nbr") AS null_count, CAST(avg("store_nbr") AS DOUBLE) AS mean, stddev_samp("store_nbr") AS std, CAST(min("store_nbr") AS VARCHAR) AS min, quantile_cont("store_nbr", 0.25) AS q25, quantile_cont("store_nbr", 0.5) AS median, quantile_cont("store_nbr", 0.75) AS q75, CAST(max("store_nbr") AS VARCHAR) AS max FROM stores
UNION ALL
SELECT 'stores' AS dataset, 'city' AS column_name, count("city") AS count, count(*) - count("city") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("city") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("city") AS VARCHAR) AS max FROM stores
UNION ALL
SELECT 'stores' AS dataset, 'state' AS column_name, count("state") AS count, count(*) - count("state") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("state") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("state") AS VARCHAR) AS max FROM stores
UNION ALL
SELECT 'stores' AS dataset, 'type' AS column_name, count("type") AS count, count(*) - count("type") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("type") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("type") AS VARCHAR) AS max FROM stores
UNION ALL
SELECT 'stores' AS dataset, 'cluster' AS column_name, count("cluster") AS count, count(*) - count("cluster") AS null_count, CAST(avg("cluster") AS DOUBLE) AS mean, stddev_samp("cluster") AS std, CAST(min("cluster") AS VARCHAR) AS min, quantile_cont("cluster", 0.25) AS q25, quantile_cont("cluster", 0.5) AS median, quantile_cont("cluster", 0.75) AS q75, CAST(max("cluster") AS VARCHAR) AS max FROM stores
UNION ALL
SELECT 'daily_transactions' AS dataset, 'date' AS column_name, count("date") AS count, count(*) - count("date") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("date") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("date") AS VARCHAR) AS max FROM daily_transactions
UNION ALL
SELECT 'daily_transactions' AS dataset, 'store_nbr' AS column_name, count("store_nbr") AS count, count(*) - count("store_nbr") AS null_count, CAST(avg("store_nbr") AS DOUBLE) AS mean, stddev_samp("store_nbr") AS std, CAST(min("store_nbr") AS VARCHAR) AS min, quantile_cont("store_nbr", 0.25) AS q25, quantile_cont("store_nbr", 0.5) AS median, quantile_cont("store_nbr", 0.75) AS q75, CAST(max("store_nbr") AS VARCHAR) AS max FROM daily_transactions
UNION ALL
SELECT 'daily_transactions' AS dataset, 'transactions' AS column_name, count("transactions") AS count, count(*) - count("transactions") AS null_count, CAST(avg("transactions") AS DOUBLE) AS mean, stddev_samp("transactions") AS std, CAST(min("transactions") AS VARCHAR) AS min, quantile_cont("transactions", 0.25) AS q25, quantile_cont("transactions", 0.5) AS median, quantile_cont("transactions", 0.75) AS q75, CAST(max("transactions") AS VARCHAR) AS max FROM daily_transactions
UNION ALL
SELECT 'oil_prices' AS dataset, 'date' AS column_name, count("date") AS count, count(*) - count("date") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("date") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("date") AS VARCHAR) AS max FROM oil_prices
UNION ALL
SELECT 'oil_prices' AS dataset, 'dcoilwtico' AS column_name, count("dcoilwtico") AS count, count(*) - count("dcoilwtico") AS null_count, CAST(avg("dcoilwtico") AS DOUBLE) AS mean, stddev_samp("dcoilwtico") AS std, CAST(min("dcoilwtico") AS VARCHAR) AS min, quantile_cont("dcoilwtico", 0.25) AS q25, quantile_cont("dcoilwtico", 0.5) AS median, quantile_cont("dcoilwtico", 0.75) AS q75, CAST(max("dcoilwtico") AS VARCHAR) AS max FROM oil_prices
UNION ALL
SELECT 'holiday_events' AS dataset, 'date' AS column_name, count("date") AS count, count(*) - count("date") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("date") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("date") AS VARCHAR) AS max FROM holiday_events
UNION ALL
SELECT 'holiday_events' AS dataset, 'type' AS column_name, count("type") AS count, count(*) - count("type") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("type") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("type") AS VARCHAR) AS max FROM holiday_events
UNION ALL
SELECT 'holiday_events' AS dataset, 'locale' AS column_name, count("locale") AS count, count(*) - count("locale") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("locale") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("locale") AS VARCHAR) AS max FROM holiday_events
UNION ALL
SELECT 'holiday_events' AS dataset, 'locale_name' AS column_name, count("locale_name") AS count, count(*) - count("locale_name") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("locale_name") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("locale_name") AS VARCHAR) AS max FROM holiday_events
UNION ALL
SELECT 'holiday_events' AS dataset, 'description' AS column_name, count("description") AS count, count(*) - count("description") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("description") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("description") AS VARCHAR) AS max FROM holiday_events
UNION ALL
SELECT 'holiday_events' AS dataset, 'transferred' AS column_name, count("transferred") AS count, count(*) - count("transferred") AS null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(min("transferred") AS VARCHAR) AS min, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q75, CAST(max("transferred") AS VARCHAR) AS max FROM holiday_events

, k AS (
    SELECT 'store_sales' AS dataset, 'id' AS key_columns, count(*) AS n FROM store_sales GROUP BY id
    UNION ALL SELECT 'store_sales', 'date,store_nbr,family', count(*) FROM store_sales GROUP BY date, store_nbr, family
    UNION ALL SELECT 'stores', 'store_nbr', count(*) FROM stores GROUP BY store_nbr
    UNION ALL SELECT 'daily_transactions', 'date,store_nbr', count(*) FROM daily_transactions GROUP BY date, store_nbr
    UNION ALL SELECT 'oil_prices', 'date', count(*) FROM oil_prices GROUP BY date
    UNION ALL SELECT 'holiday_events', 'date', count(*) FROM holiday_events GROUP BY date
)
SELECT dataset, key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeated_keys
FROM k GROUP BY dataset, key_columns

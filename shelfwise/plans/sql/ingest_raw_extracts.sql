SELECT 'store_sales' AS dataset, count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM store_sales
UNION ALL SELECT 'stores', count(*), 5 FROM stores
UNION ALL SELECT 'daily_transactions', count(*), 3 FROM daily_transactions
UNION ALL SELECT 'oil_prices', count(*), 2 FROM oil_prices
UNION ALL SELECT 'holiday_events', count(*), 6 FROM holiday_events

, raw_dates AS (
    SELECT 'store_sales' AS dataset, date AS d FROM store_sales
    UNION ALL SELECT 'daily_transactions', date FROM daily_transactions
    UNION ALL SELECT 'oil_prices', date FROM oil_prices
    UNION ALL SELECT 'holiday_events', date FROM holiday_events
),
parsed AS (
    SELECT dataset, d,
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS p
    FROM raw_dates
)
SELECT dataset, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS null_dates,
       count(*) FILTER (WHERE d IS NOT NULL AND p IS NULL) AS bad_dates, min(p) AS min_date, max(p) AS max_date
FROM parsed GROUP BY dataset

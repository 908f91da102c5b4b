, sd AS (
    SELECT store_nbr, date, max(city) AS city, sum(CAST(sales AS DECIMAL(28,6))) AS s, count(sales) AS n, count(*) AS rows,
           sum(transactions) AS rt, max(transactions) AS dt
    FROM wide GROUP BY store_nbr, date
)
SELECT store_nbr, strftime(date, '%Y-%m') AS year_month, max(city) AS city,
       CAST(COALESCE(sum(s), 0) AS DOUBLE) AS total_sales, CAST(sum(n) AS BIGINT) AS sales_count,
       CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rt) AS BIGINT) AS row_transactions,
       CAST(sum(dt) AS BIGINT) AS store_day_transactions, count(DISTINCT date) AS store_days
FROM sd GROUP BY 1, 2

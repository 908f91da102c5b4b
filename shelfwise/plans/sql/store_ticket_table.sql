, sd AS (
    SELECT store_nbr, date, sum(CAST(sales AS DECIMAL(28,6))) AS s, sum(transactions) AS rt, max(transactions) AS dt
    FROM wide GROUP BY store_nbr, date
),
t AS (
    SELECT store_nbr, CAST(COALESCE(sum(s), 0) AS DOUBLE) AS total_sales,
           CAST(sum(rt) AS BIGINT) AS row_transactions, CAST(sum(dt) AS BIGINT) AS store_day_transactions
    FROM sd GROUP BY store_nbr
)
SELECT store_nbr, total_sales, row_transactions, store_day_transactions,
       round(total_sales / NULLIF(row_transactions, 0) * 100) / 100 + 0.0 AS row_ticket,
       round(total_sales / NULLIF(store_day_transactions, 0) * 100) / 100 + 0.0 AS store_day_ticket
FROM t

, sd AS (
    SELECT store_nbr, date, sum(CAST(sales AS DECIMAL(28,6))) AS s, sum(transactions) AS rt, max(transactions) AS dt
    FROM wide GROUP BY store_nbr, date
),
t AS (
    SELECT store_nbr,
           round(CAST(COALESCE(sum(s), 0) AS DOUBLE) / NULLIF(sum(dt), 0) * 100) / 100 + 0.0 AS avg_ticket
    FROM sd GROUP BY store_nbr
)
SELECT * FROM (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY avg_ticket DESC, store_nbr) AS INTEGER) AS rank, store_nbr, avg_ticket FROM t WHERE avg_ticket IS NOT NULL
    UNION ALL
    SELECT 'bottom', CAST(row_number() OVER (ORDER BY avg_ticket, store_nbr) AS INTEGER), store_nbr, avg_ticket FROM t WHERE avg_ticket IS NOT NULL
) WHERE rank <= 3

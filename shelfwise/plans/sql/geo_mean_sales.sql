, g AS (
    SELECT 'city' AS level, city AS name, sum(CAST(sales AS DECIMAL(28,6))) AS s, count(sales) AS n,
           count(*) AS rows, count(DISTINCT store_nbr) AS stores
    FROM wide GROUP BY city
    UNION ALL
    SELECT 'state', state, sum(CAST(sales AS DECIMAL(28,6))), count(sales), count(*), count(DISTINCT store_nbr)
    FROM wide GROUP BY state
)
SELECT level, name, round(CAST(s AS DOUBLE) / NULLIF(n, 0) * 100) / 100 + 0.0 AS avg_sales, rows, stores FROM g

, t AS (SELECT date, store_nbr, max(transactions) AS transactions FROM tx GROUP BY date, store_nbr)
SELECT s.date, s.store_nbr, CAST(COALESCE(sum(CAST(s.sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales,
       count(*) AS rows, count(DISTINCT s.family) AS families,
       CAST(COALESCE(max(t.transactions), 0) AS BIGINT) AS transactions
FROM s LEFT JOIN t ON t.date = s.date AND t.store_nbr = s.store_nbr
GROUP BY s.date, s.store_nbr

, fam AS (
    SELECT family, COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS t, count(*) AS rows
    FROM wide GROUP BY family
)
SELECT family, CAST(t AS DOUBLE) AS total_sales,
       round(CAST(t AS DOUBLE) / NULLIF(CAST((SELECT sum(t) FROM fam) AS DOUBLE), 0) * 100 * 100) / 100 + 0.0 AS pct,
       rows,
       CAST(row_number() OVER (ORDER BY CAST(t AS DOUBLE) DESC, family) AS INTEGER) AS rank
FROM fam

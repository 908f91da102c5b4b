SELECT date, family, CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales,
       count(*) AS rows, count(*) FILTER (WHERE onpromotion > 0) AS promoted_rows
FROM s GROUP BY date, family

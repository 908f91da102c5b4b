SELECT strftime(date, '%Y-%m') AS year_month,
       CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales,
       round(CAST(sum(CAST(oil_price AS DECIMAL(28,6))) AS DOUBLE) / NULLIF(count(oil_price), 0) * 100) / 100 + 0.0 AS oil_price,
       count(*) AS rows
FROM wide GROUP BY 1

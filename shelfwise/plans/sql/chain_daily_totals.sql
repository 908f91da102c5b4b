SELECT date, CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales,
       count(*) AS rows, count(DISTINCT store_nbr) AS stores, bool_or(national) AS national, max(oil_price) AS oil_price
FROM wn GROUP BY date

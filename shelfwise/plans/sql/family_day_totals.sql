SELECT date, family, CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales,
       count(sales) AS sales_count, count(*) AS rows,
       count(CASE WHEN onpromotion > 0 THEN 1 END) AS promoted_rows, bool_or(national) AS national
FROM wn GROUP BY date, family

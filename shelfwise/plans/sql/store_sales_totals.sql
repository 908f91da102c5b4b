, tot AS (
    SELECT store_nbr, max(city) AS city, max(state) AS state,
           CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_sales, count(*) AS rows
    FROM wide GROUP BY store_nbr
)
SELECT store_nbr, city, state, total_sales, rows,
       CAST(row_number() OVER (ORDER BY total_sales DESC, store_nbr) AS INTEGER) AS rank
FROM tot

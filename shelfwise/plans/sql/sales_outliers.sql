, usual AS (
    SELECT store_nbr, family, median(sales) AS usual_sales FROM usable WHERE sales > 0 GROUP BY ALL
)
SELECT id, date, store_nbr, family, sales, usual_sales, sales / usual_sales AS times_usual
FROM usable JOIN usual USING (store_nbr, family)
WHERE sales > 0 AND sales >= 10 * usual_sales

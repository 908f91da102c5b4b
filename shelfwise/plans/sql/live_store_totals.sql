, version AS (
    SELECT DISTINCT ON (id) CAST(NULL AS DATE) AS delivery_date, id, CAST(date AS DATE) AS date, store_nbr, sales FROM store_sales
    UNION ALL
    SELECT DISTINCT ON (delivery_date, id) CAST(delivery_date AS DATE), id, CAST(date AS DATE), store_nbr, sales FROM sales_deliveries
),
change AS (
    SELECT delivery_date, date, store_nbr, 1 AS sign, sales FROM version
    UNION ALL
    SELECT next_delivery, date, store_nbr, -1, sales
    FROM (SELECT *, lead(delivery_date) OVER (PARTITION BY id ORDER BY delivery_date NULLS FIRST) AS next_delivery FROM version)
    WHERE next_delivery IS NOT NULL
),
summed AS (
    SELECT coalesce(delivery_date > date + 7, false) AS late, CASE WHEN late THEN delivery_date END AS delivery_date, date, store_nbr,
           CAST(sum(sign) AS BIGINT) AS lines,
           CAST(coalesce(sum(sign * CAST(CASE WHEN NOT isnan(sales) THEN sales END AS DECIMAL(30, 6))), 0) AS DOUBLE) AS sales
    FROM change GROUP BY ALL
)
SELECT CASE WHEN late THEN 'correction' ELSE 'total' END AS kind, delivery_date, date, store_nbr, lines, sales
FROM summed WHERE late OR lines > 0

, cols AS (
    SELECT * FROM (VALUES
        ('id', 1), ('date', 2), ('store_nbr', 3), ('family', 4), ('sales', 5), ('onpromotion', 6),
        ('city', 7), ('state', 8), ('store_type', 9), ('cluster', 10), ('transactions', 11),
        ('oil_price', 12), ('holiday_type', 13), ('locale', 14), ('locale_name', 15),
        ('description', 16), ('transferred', 17)) AS t(column_name, position)
),
n AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE store_nbr IS NULL) AS store_nbr, count(*) FILTER (WHERE family IS NULL) AS family,
           count(*) FILTER (WHERE sales IS NULL) AS sales, count(*) FILTER (WHERE onpromotion IS NULL) AS onpromotion,
           count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
           count(*) FILTER (WHERE store_type IS NULL) AS store_type, count(*) FILTER (WHERE cluster IS NULL) AS cluster,
           count(*) FILTER (WHERE transactions IS NULL) AS transactions, count(*) FILTER (WHERE oil_price IS NULL) AS oil_price,
           count(*) FILTER (WHERE holiday_type IS NULL) AS holiday_type, count(*) FILTER (WHERE locale IS NULL) AS locale,
           count(*) FILTER (WHERE locale_name IS NULL) AS locale_name, count(*) FILTER (WHERE description IS NULL) AS description,
           count(*) FILTER (WHERE transferred IS NULL) AS transferred
    FROM wide
),
u AS (
    UNPIVOT (SELECT * EXCLUDE (total) FROM n) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT c.column_name, CAST(c.position AS INTEGER) AS position, CAST(u.null_count AS BIGINT) AS null_count,
       CASE WHEN (SELECT total FROM n) > 0 THEN CAST(u.null_count AS DOUBLE) / (SELECT total FROM n) * 100 END AS null_pct
FROM cols c JOIN u ON u.column_name = c.column_name

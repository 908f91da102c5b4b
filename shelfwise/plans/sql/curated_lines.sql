, line AS (
    SELECT DISTINCT ON (id) id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
           store_nbr, upper(trim(family, ' ')) AS family, sales, onpromotion
    FROM store_sales
),
listed AS (
    SELECT DISTINCT ON (store_nbr) store_nbr, trim(city, ' ') AS city, trim(state, ' ') AS state, type AS store_type, cluster
    FROM stores
),
curated AS (
    SELECT id, date, line.store_nbr, family, sales, onpromotion, city, state, store_type, cluster,
           CASE WHEN date IS NULL THEN 'bad_date' WHEN sales IS NULL OR isnan(sales) THEN 'no_sales' END AS reject_reason
    FROM line LEFT JOIN listed USING (store_nbr)
),
usable AS (SELECT * FROM curated WHERE reject_reason IS NULL)

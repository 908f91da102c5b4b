, sm AS (SELECT store_nbr, count(*) AS m FROM st GROUP BY store_nbr),
dm AS (SELECT date, store_nbr, count(*) AS m FROM tx GROUP BY date, store_nbr),
j AS (
    SELECT s.date, sm.m AS ms, dm.m AS md, od.oil_price, s.date IN (SELECT date FROM hol) AS has_hol
    FROM s LEFT JOIN sm ON sm.store_nbr = s.store_nbr
    LEFT JOIN dm ON dm.date = s.date AND dm.store_nbr = s.store_nbr
    LEFT JOIN oil_daily od ON od.date = s.date
),
c AS (
    SELECT count(*) FILTER (WHERE ms IS NULL) AS no_store,
           count(*) FILTER (WHERE md IS NULL) AS no_transactions,
           count(*) FILTER (WHERE oil_price IS NULL) AS no_oil_price,
           count(*) FILTER (WHERE NOT has_hol) AS no_holiday,
           CAST(COALESCE(sum(COALESCE(ms, 1) - 1), 0) AS BIGINT) AS extra_from_store_repeats,
           CAST(COALESCE(sum(COALESCE(ms, 1) * (COALESCE(md, 1) - 1)), 0) AS BIGINT) AS extra_from_store_day_repeats
    FROM j
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE rows)

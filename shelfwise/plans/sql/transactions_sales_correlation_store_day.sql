, sd AS (
    SELECT store_nbr, date, sum(CAST(sales AS DECIMAL(28,6))) AS s, sum(transactions) AS rt, max(transactions) AS dt
    FROM wide GROUP BY store_nbr, date
),
t AS (
    SELECT store_nbr, CAST(COALESCE(sum(s), 0) AS DOUBLE) AS x, CAST(sum(dt) AS DOUBLE) AS y
    FROM sd GROUP BY store_nbr
)
SELECT CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN round(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) * 1000) / 1000 + 0.0 END AS pearson_r
FROM t

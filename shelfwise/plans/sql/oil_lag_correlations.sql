, m AS (
    SELECT strftime(date, '%Y-%m') AS ym,
           CAST(COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS DOUBLE) AS s,
           round(CAST(sum(CAST(oil_price AS DECIMAL(28,6))) AS DOUBLE) / NULLIF(count(oil_price), 0) * 100) / 100 + 0.0 AS o
    FROM wide GROUP BY 1
),
cut AS (
    SELECT row_number() OVER (ORDER BY ym) AS t, s, o FROM m WHERE ym BETWEEN '2015-01' AND '2016-12'
),
lags AS (
    SELECT CAST(range AS INTEGER) AS lag_months FROM range(-6, 7)
),
pairs AS (
    SELECT CAST(a.t - b.t AS INTEGER) AS lag_months, a.s, b.o
    FROM cut a JOIN cut b ON a.t - b.t BETWEEN -6 AND 6
)
SELECT l.lag_months,
       COALESCE((SELECT count(*) FROM pairs p WHERE p.lag_months = l.lag_months AND p.s IS NOT NULL AND p.o IS NOT NULL), 0) AS pairs,
       (SELECT CASE WHEN regr_count(o, s) >= 2 AND regr_sxx(o, s) > 0 AND regr_syy(o, s) > 0
                    THEN round(regr_sxy(o, s) / sqrt(regr_sxx(o, s) * regr_syy(o, s)) * 1000) / 1000 + 0.0 END
        FROM pairs p WHERE p.lag_months = l.lag_months) AS pearson_r
FROM lags l

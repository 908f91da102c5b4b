, f AS (
    SELECT family,
           round(CAST(sum(CAST(CASE WHEN onpromotion > 0 THEN sales END AS DECIMAL(28,6))) AS DOUBLE)
                 / NULLIF(count(CASE WHEN onpromotion > 0 THEN sales END), 0) * 100) / 100 + 0.0 AS promo_mean,
           round(CAST(sum(CAST(CASE WHEN onpromotion = 0 THEN sales END AS DECIMAL(28,6))) AS DOUBLE)
                 / NULLIF(count(CASE WHEN onpromotion = 0 THEN sales END), 0) * 100) / 100 + 0.0 AS no_promo_mean,
           count(CASE WHEN onpromotion > 0 THEN 1 END) AS promo_rows,
           count(CASE WHEN onpromotion = 0 THEN 1 END) AS no_promo_rows
    FROM wide GROUP BY family
)
SELECT family, promo_mean, no_promo_mean,
       round((promo_mean - no_promo_mean) / NULLIF(no_promo_mean, 0) * 100 * 100) / 100 + 0.0 AS uplift_pct,
       promo_rows, no_promo_rows
FROM f

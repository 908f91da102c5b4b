, p AS (
    SELECT city,
           sum(CAST(CASE WHEN date >= DATE '2014-06-01' AND date < DATE '2014-12-01' THEN sales END AS DECIMAL(28,6))) AS bs,
           count(CASE WHEN date >= DATE '2014-06-01' AND date < DATE '2014-12-01' THEN sales END) AS bn,
           count(CASE WHEN date >= DATE '2014-06-01' AND date < DATE '2014-12-01' THEN 1 END) AS brows,
           sum(CAST(CASE WHEN date >= DATE '2015-06-01' AND date < DATE '2016-01-01' THEN sales END AS DECIMAL(28,6))) AS a_s,
           count(CASE WHEN date >= DATE '2015-06-01' AND date < DATE '2016-01-01' THEN sales END) AS an,
           count(CASE WHEN date >= DATE '2015-06-01' AND date < DATE '2016-01-01' THEN 1 END) AS arows
    FROM wide GROUP BY city
),
m AS (
    SELECT city, CAST(bs AS DOUBLE) / NULLIF(bn, 0) AS before_mean, CAST(a_s AS DOUBLE) / NULLIF(an, 0) AS after_mean
    FROM p WHERE brows > 0 AND arows > 0
)
SELECT city, before_mean, after_mean,
       round((after_mean - before_mean) / NULLIF(before_mean, 0) * 100 * 100) / 100 + 0.0 AS change_pct
FROM m

, sold AS (SELECT DISTINCT date, store_nbr, family FROM usable WHERE sales > 0),
each AS (SELECT family, count(*) AS days FROM sold GROUP BY family),
met AS (
    SELECT a.family AS family_a, b.family AS family_b, count(*) AS days_both
    FROM sold a JOIN sold b ON a.date = b.date AND a.store_nbr = b.store_nbr AND a.family < b.family GROUP BY ALL
),
n AS (SELECT count(*) AS store_days FROM (SELECT DISTINCT date, store_nbr FROM sold))
SELECT a.family AS family_a, b.family AS family_b, a.days AS days_a, b.days AS days_b, coalesce(days_both, 0) AS days_both, store_days,
       coalesce(days_both, 0) * CAST(store_days AS DOUBLE) / (CAST(a.days AS DOUBLE) * b.days) AS lift
FROM each a JOIN each b ON a.family < b.family LEFT JOIN met ON a.family = family_a AND b.family = family_b, n

, a AS (SELECT count(*) AS sales_rows, COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS st FROM s),
b AS (SELECT count(*) AS wide_rows, COALESCE(sum(CAST(sales AS DECIMAL(28,6))), 0) AS wt FROM wide)
SELECT sales_rows, (SELECT wide_rows FROM b) AS wide_rows, CAST(st AS DOUBLE) AS sales_total,
       CAST((SELECT wt FROM b) AS DOUBLE) AS wide_total,
       (SELECT wide_rows FROM b) - sales_rows AS extra_rows,
       ((SELECT wide_rows FROM b) = sales_rows AND (SELECT wt FROM b) = st) AS balanced
FROM a

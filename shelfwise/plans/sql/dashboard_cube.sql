, c AS (
    SELECT strftime(u.date, '%Y-%m') AS year_month, state, family, coalesce(h.national, false) AS national, u.date, store_nbr, sales
    FROM usable u LEFT JOIN (SELECT DISTINCT date, national FROM wn) h ON u.date = h.date
),
receipt AS (SELECT DISTINCT CAST(date AS DATE) AS date, store_nbr, transactions FROM daily_transactions),
-- Every line in each of the 16 subsets of the dimensions.
spread AS (
    SELECT concat_ws(',', CASE WHEN m THEN 'year_month' END, CASE WHEN s THEN 'state' END, CASE WHEN f THEN 'family' END,
                     CASE WHEN n THEN 'national' END) AS grouped_by,
           CASE WHEN m THEN year_month END AS year_month, CASE WHEN s THEN state END AS state,
           CASE WHEN f THEN family END AS family, CASE WHEN n THEN national END AS national, date, store_nbr, sales
    FROM c, (VALUES (true), (false)) a(m), (VALUES (true), (false)) b(s), (VALUES (true), (false)) d(f), (VALUES (true), (false)) e(n)
),
total AS (
    SELECT grouped_by, year_month, state, family, national, count(*) AS lines, sum(sales) AS total_sales, count(DISTINCT store_nbr) AS stores
    FROM spread GROUP BY ALL
),
paid AS (
    SELECT grouped_by, year_month, state, family, national, CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions
    FROM (SELECT DISTINCT grouped_by, year_month, state, family, national, date, store_nbr FROM spread) LEFT JOIN receipt USING (date, store_nbr)
    GROUP BY ALL
)
SELECT t.*, transactions, total_sales / nullif(transactions, 0) AS ticket
FROM total t JOIN paid p ON t.grouped_by = p.grouped_by AND t.year_month IS NOT DISTINCT FROM p.year_month
    AND t.state IS NOT DISTINCT FROM p.state AND t.family IS NOT DISTINCT FROM p.family AND t.national IS NOT DISTINCT FROM p.national

-- The wide table over the five extracts, as plain SQL: clean dates, the
-- median-filled oil price carried forward over sales dates, the first
-- holiday event of each date, four left joins and the gap fills.
WITH s AS (
    SELECT id, CAST(date AS DATE) AS date, store_nbr, family, sales, onpromotion
    FROM store_sales
),
st AS (
    SELECT store_nbr, city, state, type AS store_type, cluster FROM stores
),
tx AS (
    SELECT CAST(date AS DATE) AS date, store_nbr, transactions FROM daily_transactions
),
oil_raw AS (
    SELECT CAST(date AS DATE) AS date, dcoilwtico AS oil_price FROM oil_prices
),
oil_filled AS (
    SELECT date, COALESCE(oil_price, (SELECT median(oil_price) FROM oil_raw)) AS oil_price
    FROM oil_raw
),
oil_day AS (
    SELECT date, max(oil_price) AS oil_price FROM oil_filled GROUP BY date
),
sales_dates AS (
    SELECT DISTINCT date FROM s
),
quoted AS (
    SELECT d.date, o.oil_price, o.date IS NOT NULL AS quoted
    FROM sales_dates d LEFT JOIN oil_day o ON o.date = d.date
),
carried AS (
    SELECT date,
           max(CASE WHEN quoted THEN date END)
               OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_date
    FROM quoted
),
oil_daily AS (
    SELECT c.date, q.oil_price
    FROM carried c LEFT JOIN quoted q ON q.date = c.price_date
),
hol AS (
    SELECT CAST(date AS DATE) AS date, type AS holiday_type, locale, locale_name,
           description, transferred, row_number() OVER () - 1 AS seq
    FROM holiday_events
),
hol_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY seq) AS rn FROM hol
    ) WHERE rn = 1
),
wide AS (
    SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion,
           st.city, st.state, st.store_type, st.cluster,
           COALESCE(tx.transactions, 0) AS transactions,
           od.oil_price,
           COALESCE(h.holiday_type, 'Non-holiday') AS holiday_type,
           COALESCE(h.locale, 'Not applicable') AS locale,
           COALESCE(h.locale_name, 'Not applicable') AS locale_name,
           COALESCE(h.description, 'No event') AS description,
           COALESCE(h.transferred, false) AS transferred
    FROM s
    LEFT JOIN st ON st.store_nbr = s.store_nbr
    LEFT JOIN tx ON tx.date = s.date AND tx.store_nbr = s.store_nbr
    LEFT JOIN oil_daily od ON od.date = s.date
    LEFT JOIN hol_first h ON h.date = s.date
),
wn AS (
    SELECT *, (locale = 'National' AND NOT transferred AND holiday_type <> 'Work Day') AS national
    FROM wide
)

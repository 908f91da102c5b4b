, event AS (
    SELECT DISTINCT locale, trim(locale_name, ' ') AS locale_name, CAST(date AS DATE) AS date
    FROM holiday_events WHERE locale IN ('Regional', 'Local') AND NOT transferred AND type <> 'Work Day'
),
store_day AS (
    SELECT store_nbr, date, any_value(city) AS city, any_value(state) AS state, CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS total
    FROM usable GROUP BY store_nbr, date
),
concerned AS (
    SELECT p.locale, p.locale_name, s.*, EXISTS (
        SELECT 1 FROM event e WHERE e.locale = p.locale AND e.locale_name = p.locale_name AND e.date = s.date) AS holiday
    FROM (SELECT DISTINCT locale, locale_name FROM event) p
    LEFT JOIN store_day s ON p.locale_name = CASE p.locale WHEN 'Regional' THEN s.state ELSE s.city END
),
mean AS (
    SELECT locale, locale_name, count(DISTINCT store_nbr) AS stores, count(*) FILTER (holiday AND store_nbr IS NOT NULL) AS holiday_store_days,
           avg(total) FILTER (holiday) AS holiday_avg, avg(total) FILTER (NOT holiday) AS normal_avg
    FROM concerned GROUP BY locale, locale_name
)
SELECT *, (holiday_avg - normal_avg) / nullif(normal_avg, 0) * 100 AS diff_pct FROM mean

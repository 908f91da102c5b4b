, day_count AS (
    SELECT date_trunc('month', date) AS month, count(DISTINCT date) AS days FROM usable GROUP BY 1
),
month_sum AS (
    SELECT family, date_trunc('month', date) AS month, CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS total FROM usable GROUP BY 1, 2
),
month_list AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM day_count
),
daily AS (
    SELECT f.family, l.month, coalesce(total / days, 0) AS daily_sales
    FROM (SELECT DISTINCT family FROM usable) f CROSS JOIN month_list l
    LEFT JOIN day_count d ON d.month = l.month
    LEFT JOIN month_sum s ON s.month = l.month AND s.family = f.family
),
smooth AS (
    SELECT *, (sum(daily_sales) OVER (PARTITION BY family ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
               + (lag(daily_sales, 6) OVER w + lead(daily_sales, 6) OVER w) / 2) / 12 AS trend
    FROM daily WINDOW w AS (PARTITION BY family ORDER BY month)
),
factor AS (
    SELECT family, month(month) AS of_year, avg(daily_sales / nullif(trend, 0)) AS factor FROM smooth GROUP BY 1, 2
),
level AS (
    SELECT family, CASE WHEN count(factor) = 12 THEN avg(factor) END AS level FROM factor GROUP BY family
)
SELECT family, strftime(month, '%Y-%m') AS year_month, daily_sales, trend, factor / nullif(level, 0) AS seasonal,
       daily_sales / nullif(trend * factor / nullif(level, 0), 0) AS remainder
FROM smooth JOIN factor f USING (family) JOIN level USING (family)
WHERE f.of_year = month(month)

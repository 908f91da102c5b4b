, hd AS (
    SELECT DISTINCT date FROM wn WHERE national
),
near AS (
    SELECT h.date AS holiday, CAST(unnest(generate_series(h.date - INTERVAL 3 DAY, h.date + INTERVAL 3 DAY, INTERVAL 1 DAY)) AS DATE) AS date
    FROM hd h
)
SELECT date, bool_or(holiday = date) AS is_holiday,
       date IN (SELECT date FROM wide) AS has_sales,
       CAST(count(*) AS INTEGER) AS holidays_near
FROM near GROUP BY date

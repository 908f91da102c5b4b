SELECT date, holiday_type, locale, locale_name, description, transferred, seq, events,
       (locale = 'National' AND NOT transferred AND holiday_type <> 'Work Day') AS national
FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY seq) AS rn, count(*) OVER (PARTITION BY date) AS events
    FROM hol
) WHERE rn = 1

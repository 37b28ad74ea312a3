-- Clean visits per observed date.
SELECT
    visit_date,
    CAST(year(visit_date) AS INTEGER) AS year,
    CAST(month(visit_date) AS INTEGER) AS month,
    CAST(day(visit_date) AS INTEGER) AS day,
    count(*) AS visits
FROM clean_visits
WHERE visit_date IS NOT NULL
GROUP BY visit_date

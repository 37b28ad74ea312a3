-- Clean visits per year-month, observed days and the 30-day rate.
SELECT
    CAST(year(visit_date) AS INTEGER) AS year,
    CAST(month(visit_date) AS INTEGER) AS month,
    count(*) AS visits,
    count(DISTINCT visit_date) AS observed_days,
    count(*) / count(DISTINCT visit_date) * 30 AS per_30_days
FROM clean_visits
WHERE visit_date IS NOT NULL
GROUP BY 1, 2

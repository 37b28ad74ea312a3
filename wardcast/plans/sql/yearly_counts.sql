SELECT CAST(year(visit_date) AS INTEGER) AS year, count(*) AS visits
FROM clean_visits WHERE visit_date IS NOT NULL GROUP BY 1 ORDER BY 1

SELECT
    year,
    arg_min(visit_date, (-visits, visit_date)) AS busiest_date,
    max(visits) AS busiest_visits,
    arg_min(visit_date, (visits, visit_date)) AS quietest_date,
    min(visits) AS quietest_visits
FROM daily_visit_counts GROUP BY year

SELECT hospital, coalesce(bool_or(year(visit_date) = 2021), false) AS in_year, count(*) AS visits
FROM visit_features WHERE hospital IS NOT NULL GROUP BY hospital ORDER BY hospital

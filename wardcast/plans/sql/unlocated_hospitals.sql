SELECT hospital, count(*) AS visits, bool_or(lat IS NULL) AS lat_missing, bool_or(lon IS NULL) AS lon_missing
FROM visit_features WHERE hospital IS NOT NULL GROUP BY hospital
HAVING bool_or(lat IS NULL) OR bool_or(lon IS NULL)

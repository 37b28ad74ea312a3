SELECT area, hospital, count(DISTINCT health_zone) AS zones, count(DISTINCT is_urban) AS urban_levels
FROM visit_features WHERE area IS NOT NULL AND hospital IS NOT NULL GROUP BY area, hospital

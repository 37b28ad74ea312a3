SELECT province, list(area ORDER BY first_id) AS areas
FROM (
    SELECT province, area, min(visit_id) AS first_id
    FROM visit_features WHERE province IS NOT NULL GROUP BY province, area
) GROUP BY province

SELECT dimension, value, count(*) AS rows FROM (
    SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value FROM visit_features WHERE triage_level IS NULL
    UNION ALL
    SELECT 'is_urban', CAST(is_urban AS VARCHAR) FROM visit_features WHERE triage_level IS NULL
    UNION ALL
    SELECT 'health_zone', health_zone FROM visit_features WHERE triage_level IS NULL
) GROUP BY dimension, value

SELECT 'health_zone' AS column_a, 'is_urban' AS column_b,
       count(*) FILTER (WHERE health_zone IS NULL) AS nulls_a,
       count(*) FILTER (WHERE is_urban IS NULL) AS nulls_b,
       count(*) FILTER (WHERE (health_zone IS NULL) <> (is_urban IS NULL)) AS mismatched,
       count(*) FILTER (WHERE (health_zone IS NULL) <> (is_urban IS NULL)) = 0 AS same_rows
FROM visit_features
UNION ALL
SELECT 'age', 'is_male',
       count(*) FILTER (WHERE age IS NULL),
       count(*) FILTER (WHERE is_male IS NULL),
       count(*) FILTER (WHERE (age IS NULL) <> (is_male IS NULL)),
       count(*) FILTER (WHERE (age IS NULL) <> (is_male IS NULL)) = 0
FROM visit_features

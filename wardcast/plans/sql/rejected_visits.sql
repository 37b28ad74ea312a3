SELECT visit_id, visit_date, hospital, age, triage_level,
    list_filter([
        CASE WHEN NOT coalesce(age BETWEEN 0 AND 117, false) THEN 'age' END,
        CASE WHEN triage_level IS NULL THEN 'triage' END,
        CASE WHEN coalesce(visit_date BETWEEN DATE '2021-01-01' AND DATE '2021-04-30', false) THEN 'period' END
    ], lambda x: x IS NOT NULL) AS reasons
FROM visit_features
WHERE NOT coalesce(age BETWEEN 0 AND 117 AND triage_level IS NOT NULL
                   AND NOT coalesce(visit_date BETWEEN DATE '2021-01-01' AND DATE '2021-04-30', false), false)

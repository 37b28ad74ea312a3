-- Typed visits that pass the age, triage and period rules, with integer triage and age.
SELECT * REPLACE (
    CAST(trunc(triage_level) AS INTEGER) AS triage_level,
    CAST(trunc(age) AS INTEGER) AS age
)
FROM visit_features
WHERE age BETWEEN 0 AND 117
  AND triage_level IS NOT NULL
  AND NOT coalesce(visit_date BETWEEN DATE '2021-01-01' AND DATE '2021-04-30', false)

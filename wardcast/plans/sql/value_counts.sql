SELECT triage_level, count(*) AS visits,
       CAST(row_number() OVER (ORDER BY count(*) DESC, triage_level) AS INTEGER) AS position
FROM visit_features WHERE triage_level IS NOT NULL GROUP BY triage_level

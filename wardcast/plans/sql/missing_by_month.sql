SELECT year_month, count(*) AS visits, count(*) FILTER (WHERE triage_level IS NULL) AS missing,
       CASE WHEN count(*) FILTER (WHERE triage_level IS NULL) > 0
            THEN 100.0 * count(*) FILTER (WHERE triage_level IS NULL) / count(*) END AS pct_missing
FROM visit_features WHERE year_month IS NOT NULL GROUP BY year_month

SELECT visit_time, count(*) AS rows FROM visit_log
WHERE NOT coalesce(regexp_matches(visit_time, '^[0-9]{2}:[0-9]{2}$'), false)
GROUP BY visit_time

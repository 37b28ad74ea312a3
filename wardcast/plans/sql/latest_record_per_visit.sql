SELECT
    arg_max(visit_id, (received_at, visit_id)) AS visit_id,
    max(received_at) AS received_at,
    count(*) AS copies,
    min(received_at) AS first_received_at
FROM visit_log
GROUP BY visit_date, visit_time, weekday_name, triage_level, age, sex, origin, health_zone, hospital, area, province

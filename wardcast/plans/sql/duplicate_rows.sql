SELECT min(visit_id) AS first_visit_id, count(*) AS copies, count(*) - 1 AS surplus
FROM visit_features
GROUP BY visit_date, visit_time, visit_ts, weekday_name, triage_level, age, is_male, is_urban, health_zone, hospital, area, province, hour, day_of_year, month_of_year, year, month, day, year_month, hour_sin, hour_cos, day_sin, day_cos, month_sin, month_cos, is_holiday, season, shift, lat, lon
HAVING count(*) >= 2

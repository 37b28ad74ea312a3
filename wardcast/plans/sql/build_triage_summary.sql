SELECT
    hospital, visit_date, shift, triage_level, mean_age, male_share, patients, is_holiday, season, month_of_year,
    CASE WHEN count(*) OVER w3 = 3 THEN avg(patients) OVER w3 END AS patients_roll_3,
    CASE WHEN count(*) OVER w9 = 9 THEN avg(patients) OVER w9 END AS patients_roll_9,
    coalesce(weekday_name = 'LUNES', false) AS dow_lunes,
    coalesce(weekday_name = 'MARTES', false) AS dow_martes,
    coalesce(weekday_name = 'MIÉRCOLES', false) AS dow_miercoles,
    coalesce(weekday_name = 'JUEVES', false) AS dow_jueves,
    coalesce(weekday_name = 'VIERNES', false) AS dow_viernes,
    coalesce(weekday_name = 'SÁBADO', false) AS dow_sabado,
    coalesce(weekday_name = 'DOMINGO', false) AS dow_domingo
FROM (
    SELECT
        hospital, visit_date, shift, triage_level,
        avg(mean_age) AS mean_age,
        avg(male_share) AS male_share,
        CAST(sum(triage_seq) AS BIGINT) AS patients,
        first(is_holiday ORDER BY visit_id) AS is_holiday,
        first(season ORDER BY visit_id) AS season,
        first(month_of_year ORDER BY visit_id) AS month_of_year,
        first(weekday_name ORDER BY visit_id) AS weekday_name
    FROM enriched_visits
    WHERE hospital IS NOT NULL AND visit_date IS NOT NULL AND shift IS NOT NULL AND triage_level IS NOT NULL
      AND mean_age IS NOT NULL AND male_share IS NOT NULL AND triage_seq IS NOT NULL AND shift_seq IS NOT NULL
      AND is_holiday IS NOT NULL AND weekday_name IS NOT NULL AND season IS NOT NULL AND month_of_year IS NOT NULL
    GROUP BY hospital, visit_date, shift, triage_level
)
WINDOW
    w3 AS (PARTITION BY hospital, triage_level ORDER BY visit_date, shift ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
    w9 AS (PARTITION BY hospital, triage_level ORDER BY visit_date, shift ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)

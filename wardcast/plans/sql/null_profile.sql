WITH counts AS (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE visit_date IS NULL) AS visit_date,
            count(*) FILTER (WHERE visit_time IS NULL) AS visit_time,
            count(*) FILTER (WHERE visit_ts IS NULL) AS visit_ts,
            count(*) FILTER (WHERE weekday_name IS NULL) AS weekday_name,
            count(*) FILTER (WHERE triage_level IS NULL) AS triage_level,
            count(*) FILTER (WHERE age IS NULL) AS age,
            count(*) FILTER (WHERE is_male IS NULL) AS is_male,
            count(*) FILTER (WHERE is_urban IS NULL) AS is_urban,
            count(*) FILTER (WHERE health_zone IS NULL) AS health_zone,
            count(*) FILTER (WHERE hospital IS NULL) AS hospital,
            count(*) FILTER (WHERE area IS NULL) AS area,
            count(*) FILTER (WHERE province IS NULL) AS province,
            count(*) FILTER (WHERE hour IS NULL) AS hour,
            count(*) FILTER (WHERE day_of_year IS NULL) AS day_of_year,
            count(*) FILTER (WHERE month_of_year IS NULL) AS month_of_year,
            count(*) FILTER (WHERE year IS NULL) AS year,
            count(*) FILTER (WHERE month IS NULL) AS month,
            count(*) FILTER (WHERE day IS NULL) AS day,
            count(*) FILTER (WHERE year_month IS NULL) AS year_month,
            count(*) FILTER (WHERE hour_sin IS NULL) AS hour_sin,
            count(*) FILTER (WHERE hour_cos IS NULL) AS hour_cos,
            count(*) FILTER (WHERE day_sin IS NULL) AS day_sin,
            count(*) FILTER (WHERE day_cos IS NULL) AS day_cos,
            count(*) FILTER (WHERE month_sin IS NULL) AS month_sin,
            count(*) FILTER (WHERE month_cos IS NULL) AS month_cos,
            count(*) FILTER (WHERE is_holiday IS NULL) AS is_holiday,
            count(*) FILTER (WHERE season IS NULL) AS season,
            count(*) FILTER (WHERE shift IS NULL) AS shift,
            count(*) FILTER (WHERE lat IS NULL) AS lat,
            count(*) FILTER (WHERE lon IS NULL) AS lon
        FROM visit_features
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM counts
UNION ALL
SELECT '__total__', CAST(sum(nulls) AS BIGINT) FROM counts

WITH rows_in AS (
    SELECT * FROM clean_visits WHERE hospital IS NOT NULL AND visit_ts IS NOT NULL
), counts AS (
    SELECT hospital, visit_date, shift, count(*) AS patients, avg(age) AS mean_age, avg(is_male) AS male_share
    FROM rows_in GROUP BY 1, 2, 3
), spine AS (
    SELECT b.hospital, CAST(d.d AS DATE) AS visit_date, s.shift, s.k
    FROM (SELECT hospital, min(visit_date) AS lo, max(visit_date) AS hi FROM rows_in GROUP BY hospital) b,
         LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d,
         (VALUES ('Madrugada', 0), ('Día', 1), ('Noche', 2)) s(shift, k)
), filled AS (
    SELECT
        sp.hospital, sp.visit_date, sp.shift, sp.k,
        CAST(coalesce(c.patients, 0) AS BIGINT) AS patients,
        c.mean_age, c.male_share,
        CASE WHEN dayofweek(sp.visit_date) = 0 OR h.holiday IS NOT NULL THEN 1 ELSE 0 END AS is_holiday,
        CASE
            WHEN month(sp.visit_date) * 100 + day(sp.visit_date) >= 1221 THEN 'Invierno'
            WHEN month(sp.visit_date) * 100 + day(sp.visit_date) >= 923 THEN 'Otoño'
            WHEN month(sp.visit_date) * 100 + day(sp.visit_date) >= 621 THEN 'Verano'
            WHEN month(sp.visit_date) * 100 + day(sp.visit_date) >= 320 THEN 'Primavera'
            ELSE 'Invierno'
        END AS season,
        CAST(month(sp.visit_date) AS INTEGER) AS month_of_year
    FROM spine sp
    LEFT JOIN counts c ON sp.hospital = c.hospital AND sp.visit_date = c.visit_date AND sp.shift = c.shift
    LEFT JOIN holiday_dates h ON sp.visit_date = h.holiday
)
SELECT
    hospital, visit_date, shift, patients, mean_age, male_share, is_holiday, season, month_of_year,
    CASE WHEN count(*) OVER w3 = 3 THEN avg(patients) OVER w3 END AS prev_roll_3,
    CASE WHEN count(*) OVER w9 = 9 THEN avg(patients) OVER w9 END AS prev_roll_9
FROM filled
WINDOW
    w3 AS (PARTITION BY hospital ORDER BY visit_date, k ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w9 AS (PARTITION BY hospital ORDER BY visit_date, k ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)

-- Every raw visit typed, repaired and enriched with calendar, shift and coordinates.
SELECT
    t.visit_id,
    t.visit_date,
    t.visit_time,
    t.visit_ts,
    t.weekday_name,
    t.triage_level,
    t.age,
    t.is_male,
    t.is_urban,
    t.health_zone,
    regexp_replace(t.hospital, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS hospital,
    t.area,
    t.province,
    CAST(hour(t.visit_ts) AS INTEGER) AS hour,
    CAST(dayofyear(t.visit_ts) AS INTEGER) AS day_of_year,
    CAST(month(t.visit_ts) AS INTEGER) AS month_of_year,
    CAST(year(t.visit_date) AS INTEGER) AS year,
    CAST(month(t.visit_date) AS INTEGER) AS month,
    CAST(day(t.visit_date) AS INTEGER) AS day,
    strftime(t.visit_ts, '%Y-%m') AS year_month,
    sin(2 * pi() * hour(t.visit_ts) / 24) AS hour_sin,
    cos(2 * pi() * hour(t.visit_ts) / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(t.visit_ts) / 365) AS day_sin,
    cos(2 * pi() * dayofyear(t.visit_ts) / 365) AS day_cos,
    sin(2 * pi() * month(t.visit_ts) / 12) AS month_sin,
    cos(2 * pi() * month(t.visit_ts) / 12) AS month_cos,
    CASE WHEN dayofweek(t.visit_ts) = 0 OR h.holiday IS NOT NULL THEN 1 ELSE 0 END AS is_holiday,
    CASE
        WHEN t.visit_ts IS NULL THEN NULL
        WHEN month(t.visit_ts) * 100 + day(t.visit_ts) >= 1221 THEN 'Invierno'
        WHEN month(t.visit_ts) * 100 + day(t.visit_ts) >= 923 THEN 'Otoño'
        WHEN month(t.visit_ts) * 100 + day(t.visit_ts) >= 621 THEN 'Verano'
        WHEN month(t.visit_ts) * 100 + day(t.visit_ts) >= 320 THEN 'Primavera'
        ELSE 'Invierno'
    END AS season,
    CASE
        WHEN hour(t.visit_ts) < 8 THEN 'Madrugada'
        WHEN hour(t.visit_ts) < 16 THEN 'Día'
        ELSE 'Noche'
    END AS shift,
    coalesce(s.lat, f.lat) AS lat,
    coalesce(s.lon, f.lon) AS lon
FROM (
    SELECT
        p.*,
        CASE
            WHEN p.visit_date IS NOT NULL AND p.visit_time IS NOT NULL
            THEN make_timestamp(
                year(p.visit_date), month(p.visit_date), day(p.visit_date),
                CAST(substr(p.visit_time, 1, 2) AS BIGINT), CAST(substr(p.visit_time, 4, 2) AS BIGINT), 0.0)
        END AS visit_ts
    FROM (
        SELECT
            r.visit_id,
            CASE WHEN year(r.d0) >= 1 THEN r.d0 END AS visit_date,
            CASE
                WHEN CAST(substr(r.t0, 1, 2) AS INTEGER) <= 23 AND CAST(substr(r.t0, 4, 2) AS INTEGER) <= 59
                THEN r.t0
            END AS visit_time,
            r.weekday_name,
            CASE
                WHEN regexp_matches(r.triage_trim, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                THEN TRY_CAST(r.triage_trim AS DOUBLE)
            END AS triage_level,
            CASE
                WHEN regexp_matches(r.age_trim, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                THEN TRY_CAST(r.age_trim AS DOUBLE)
            END AS age,
            CASE r.sex WHEN 'Hombre' THEN 1 WHEN 'Mujer' THEN 0 END AS is_male,
            CASE r.origin WHEN 'Urbano' THEN 1 WHEN 'Rural' THEN 0 END AS is_urban,
            r.health_zone,
            r.hospital,
            r.area,
            r.province
        FROM (
            SELECT
                v.*,
                CASE
                    WHEN regexp_matches(v.visit_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN CAST(try_strptime(v.visit_date, '%Y-%m-%d') AS DATE)
                    WHEN regexp_matches(v.visit_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                    THEN CAST(try_strptime(v.visit_date, '%d/%m/%Y') AS DATE)
                END AS d0,
                CASE WHEN regexp_matches(v.visit_time, '^[0-9]{2}:[0-9]{2}$') THEN v.visit_time ELSE '00:00' END AS t0,
                regexp_replace(v.triage_level, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS triage_trim,
                regexp_replace(v.age, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS age_trim
            FROM visit_log v
        ) r
    ) p
) t
LEFT JOIN holiday_dates h ON t.visit_ts = CAST(h.holiday AS TIMESTAMP)
LEFT JOIN hospital_sites s ON t.hospital = s.hospital
LEFT JOIN site_fallbacks f
    ON regexp_replace(t.hospital, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') = f.hospital

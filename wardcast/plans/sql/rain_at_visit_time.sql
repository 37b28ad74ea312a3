WITH located AS (
    SELECT v.visit_id, s.station_id, v.visit_ts AS anchor_ts
    FROM clean_visits v
    LEFT JOIN site_stations s ON v.lat = s.lat AND v.lon = s.lon
), probes AS (
    SELECT DISTINCT station_id, anchor_ts, anchor_ts - to_hours(k) AS ts
    FROM located, (SELECT unnest(range(0, 8)) AS k)
    WHERE station_id IS NOT NULL AND anchor_ts IS NOT NULL
), prev AS (
    SELECT p.station_id, p.anchor_ts, p.ts, r.obs_ts AS pt, r.prcp AS pv
    FROM probes p ASOF LEFT JOIN hourly_rain r ON p.station_id = r.station_id AND p.ts >= r.obs_ts
), both_sides AS (
    SELECT p.*, r.obs_ts AS nt, r.prcp AS nv
    FROM prev p ASOF LEFT JOIN hourly_rain r ON p.station_id = r.station_id AND p.ts <= r.obs_ts
), picked AS (
    SELECT station_id, anchor_ts,
        CASE WHEN pt IS NOT NULL AND (nt IS NULL OR ts - pt <= nt - ts) THEN ts - pt ELSE nt - ts END AS d,
        CASE WHEN pt IS NOT NULL AND (nt IS NULL OR ts - pt <= nt - ts) THEN pv ELSE nv END AS v
    FROM both_sides
), per_anchor AS (
    SELECT station_id, anchor_ts,
        CAST(count(*) FILTER (WHERE d <= INTERVAL 1 HOUR) AS INTEGER) AS matched,
        sum(v) FILTER (WHERE d <= INTERVAL 1 HOUR) AS rain
    FROM picked GROUP BY station_id, anchor_ts
)
SELECT l.visit_id, l.station_id, CAST(coalesce(a.matched, 0) AS INTEGER) AS matched, a.rain AS rain_8h
FROM located l LEFT JOIN per_anchor a ON l.station_id = a.station_id AND l.anchor_ts = a.anchor_ts

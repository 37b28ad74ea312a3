-- Nearest hourly station of each distinct clean-visit site, by brute force over all candidates.
SELECT
    s.lat, s.lon,
    arg_min(c.station_id, (c.d, c.station_id)) AS station_id,
    min(c.d) AS distance_km
FROM (SELECT DISTINCT lat, lon FROM clean_visits WHERE lat IS NOT NULL AND lon IS NOT NULL) s
LEFT JOIN LATERAL (
    SELECT st.station_id,
        2 * 6371.0 * asin(sqrt(
            pow(sin(radians(st.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(st.lat)) * pow(sin(radians(st.lon - s.lon) / 2), 2))) AS d
    FROM weather_stations st
    WHERE st.has_hourly AND st.lat IS NOT NULL AND st.lon IS NOT NULL
) c ON true
GROUP BY s.lat, s.lon

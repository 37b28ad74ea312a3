WITH loads AS (
    SELECT
        r.hospital, visit_date, r.shift, patients, q50,
        patients > q75 + 1.5 * (q75 - q25) AS surge, patients < q25 - 1.5 * (q75 - q25) AS lull,
        coalesce(s.lat, f.lat) AS lat, coalesce(s.lon, f.lon) AS lon
    FROM roster_rows r JOIN usual_load USING (hospital, weekday, shift)
    LEFT JOIN hospital_sites s ON s.hospital = r.hospital
    LEFT JOIN site_fallbacks f ON f.hospital = r.hospital
), pairs AS (
    SELECT
        a.hospital, a.visit_date, a.shift, b.hospital AS relief_hospital, b.q50 - b.patients AS room,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_km
    FROM loads a JOIN loads b ON a.visit_date = b.visit_date AND a.shift = b.shift AND a.hospital <> b.hospital
    WHERE a.surge AND b.patients <= b.q50 AND NOT b.lull
      AND a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
), nearest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY hospital, visit_date, shift ORDER BY distance_km, relief_hospital) = 1
)
SELECT hospital, visit_date, shift, patients, patients - q50 AS excess, relief_hospital, distance_km, room
FROM loads LEFT JOIN nearest USING (hospital, visit_date, shift) WHERE surge

SELECT area, lat, lon, count(*) AS visits FROM clean_visits
WHERE area IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY area, lat, lon

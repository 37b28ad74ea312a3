-- One rain reading per station and hour: null as 0, repeats keep the largest.
SELECT station_id, obs_ts, max(coalesce(prcp, 0.0)) AS prcp FROM rain_hourly GROUP BY station_id, obs_ts

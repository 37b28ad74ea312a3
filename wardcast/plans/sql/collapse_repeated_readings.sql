SELECT station_id, obs_ts, count(*) AS copies, sum(prcp) AS prcp_sum, max(prcp) AS prcp_max
FROM rain_hourly GROUP BY station_id, obs_ts

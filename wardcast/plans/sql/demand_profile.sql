SELECT
    hospital, weekday, shift, count(*) AS shifts,
    avg(patients) AS mean, stddev_samp(patients) AS std, min(patients) AS min,
    quantile_cont(patients, 0.25) AS q25, quantile_cont(patients, 0.5) AS q50, quantile_cont(patients, 0.75) AS q75,
    max(patients) AS max
FROM roster_rows GROUP BY hospital, weekday, shift

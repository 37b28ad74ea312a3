SELECT
    hospital, weekday, shift,
    quantile_cont(patients, 0.25) AS q25, quantile_cont(patients, 0.5) AS q50, quantile_cont(patients, 0.75) AS q75
FROM roster_rows GROUP BY hospital, weekday, shift

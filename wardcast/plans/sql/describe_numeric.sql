SELECT count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75,
       max(age) AS max
FROM visit_features WHERE age IS NOT NULL

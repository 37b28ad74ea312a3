SELECT
    year,
    arg_min(month, (-per_30_days, month)) AS busiest_month,
    max(per_30_days) AS busiest_rate,
    arg_min(month, (per_30_days, month)) AS quietest_month,
    min(per_30_days) AS quietest_rate
FROM normalized_months GROUP BY year

SELECT year, month, per_30_days,
       CAST(row_number() OVER (ORDER BY per_30_days DESC, year, month) AS INTEGER) AS position
FROM normalized_months

SELECT prefix, rows, CAST(row_number() OVER (ORDER BY rows DESC, prefix) AS INTEGER) AS position
FROM (
    SELECT substr(visit_date, 1, 10) AS prefix, count(*) AS rows
    FROM visit_log WHERE visit_date IS NOT NULL GROUP BY 1
    ORDER BY rows DESC, prefix LIMIT 10
)

SELECT
    hospital, visit_date,
    CAST(sum(patients) AS BIGINT) AS patients,
    CAST(coalesce(sum(patients) FILTER (WHERE shift = 'Madrugada'), 0) AS BIGINT) AS madrugada,
    CAST(coalesce(sum(patients) FILTER (WHERE shift = 'Día'), 0) AS BIGINT) AS dia,
    CAST(coalesce(sum(patients) FILTER (WHERE shift = 'Noche'), 0) AS BIGINT) AS noche,
    CAST(count(*) AS INTEGER) AS shifts
FROM shift_summary
GROUP BY hospital, visit_date

-- Shift-summary rows with no null, with the hospital's cutoff, side, position and sizes.
SELECT *,
    CASE WHEN visit_date <= cutoff THEN 'train' ELSE 'test' END AS side,
    CAST(row_number() OVER (PARTITION BY hospital ORDER BY visit_date, shift) - 1 AS INTEGER) AS position,
    count(*) OVER (PARTITION BY hospital) AS n_rows,
    count(*) FILTER (WHERE visit_date <= cutoff) OVER (PARTITION BY hospital) AS n_train,
    count(*) FILTER (WHERE visit_date > cutoff) OVER (PARTITION BY hospital) AS n_test
FROM (
    SELECT *, CAST(max(visit_date) OVER (PARTITION BY hospital) - INTERVAL 3 MONTH AS DATE) AS cutoff
    FROM shift_summary
    WHERE COLUMNS(*) IS NOT NULL
)

WITH train AS (
    SELECT hospital, visit_date, shift, position, count(*) OVER (PARTITION BY hospital) AS n
    FROM modelling_rows
    WHERE n_rows >= 100 AND n_train > 0 AND n_test > 0 AND side = 'train'
)
SELECT hospital, CAST(f.fold AS INTEGER) AS fold, visit_date, shift, position,
    CASE WHEN position < n - (3 - f.fold) * (n // 4) THEN 'train' ELSE 'test' END AS role
FROM train, (SELECT unnest(range(0, 3)) AS fold) f
WHERE position < n - (3 - f.fold) * (n // 4) + (n // 4)

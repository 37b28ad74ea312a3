WITH parts AS (
    SELECT
        visit_id, visit_date,
        regexp_matches(visit_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS iso,
        regexp_matches(visit_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AS dmy
    FROM visit_log
), nums AS (
    SELECT *,
        CAST(CASE WHEN iso THEN substr(visit_date, 1, 4) WHEN dmy THEN substr(visit_date, 7, 4) END AS INTEGER) AS y,
        CAST(CASE WHEN iso THEN substr(visit_date, 6, 2) WHEN dmy THEN substr(visit_date, 4, 2) END AS INTEGER) AS m,
        CAST(CASE WHEN iso THEN substr(visit_date, 9, 2) WHEN dmy THEN substr(visit_date, 1, 2) END AS INTEGER) AS d
    FROM parts
)
SELECT n.visit_id, n.visit_date,
    CASE
        WHEN n.visit_date IS NULL OR n.visit_date = '' THEN 'missing'
        WHEN (n.iso OR n.dmy) AND n.m BETWEEN 1 AND 12 AND n.d BETWEEN 1 AND 31
             AND n.d > CASE WHEN n.m IN (4, 6, 9, 11) THEN 30
                            WHEN n.m = 2 THEN CASE WHEN (n.y % 4 = 0 AND n.y % 100 <> 0) OR n.y % 400 = 0
                                                   THEN 29 ELSE 28 END
                            ELSE 31 END
        THEN 'day_out_of_month'
        ELSE 'unparseable'
    END AS reason
FROM nums n
WHERE n.visit_id NOT IN (SELECT visit_id FROM visit_features WHERE visit_date IS NOT NULL)

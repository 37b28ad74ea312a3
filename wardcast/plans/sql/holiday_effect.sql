WITH days AS (
    SELECT hospital, visit_date, CAST(sum(patients) AS BIGINT) AS patients FROM roster_rows GROUP BY hospital, visit_date
), ordinary AS (
    SELECT * FROM days
    WHERE NOT EXISTS (SELECT 1 FROM holiday_dates h WHERE abs(h.holiday - visit_date) <= 1)
), near AS (
    SELECT d.hospital, h.holiday, h.name, CAST(d.visit_date - h.holiday AS INTEGER) AS day_offset, d.visit_date, d.patients
    FROM days d JOIN holiday_dates h ON abs(d.visit_date - h.holiday) <= 1
)
SELECT
    n.hospital, n.holiday, n.name, n.day_offset, n.visit_date, n.patients,
    count(o.patients) AS ordinary_days, avg(o.patients) AS usual,
    CASE WHEN avg(o.patients) > 0 THEN 100 * (n.patients - avg(o.patients)) / avg(o.patients) END AS change_pct
FROM near n
LEFT JOIN ordinary o
    ON o.hospital = n.hospital AND abs(o.visit_date - n.visit_date) <= 28 AND (o.visit_date - n.visit_date) % 7 = 0
GROUP BY n.hospital, n.holiday, n.name, n.day_offset, n.visit_date, n.patients

SELECT
    hospital, visit_date, shift, patients, q50 AS usual,
    q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high,
    CASE WHEN patients > q50 THEN 'surge' ELSE 'lull' END AS kind
FROM roster_rows JOIN usual_load USING (hospital, weekday, shift)
WHERE patients < q25 - 1.5 * (q75 - q25) OR patients > q75 + 1.5 * (q75 - q25)

-- Clean visits with per-shift running counters, shift means and the rural share of the shift label.
SELECT
    c.*,
    CASE WHEN c.hospital IS NOT NULL AND c.visit_date IS NOT NULL THEN
        row_number() OVER (PARTITION BY c.hospital, c.visit_date, c.shift ORDER BY c.visit_id) END AS shift_seq,
    CASE WHEN c.hospital IS NOT NULL AND c.visit_date IS NOT NULL THEN
        row_number() OVER (PARTITION BY c.hospital, c.visit_date, c.shift, c.triage_level ORDER BY c.visit_id) END
        AS triage_seq,
    CASE WHEN c.hospital IS NOT NULL AND c.visit_date IS NOT NULL THEN
        avg(c.age) OVER (PARTITION BY c.hospital, c.visit_date, c.shift) END AS mean_age,
    CASE WHEN c.hospital IS NOT NULL AND c.visit_date IS NOT NULL THEN
        avg(c.is_male) OVER (PARTITION BY c.hospital, c.visit_date, c.shift) END AS male_share,
    r.rural_pct
FROM clean_visits c
LEFT JOIN (
    SELECT
        shift,
        round_even(100.0 * count(*) FILTER (WHERE is_urban = 0) / nullif(count(is_urban), 0) * 100, 0) / 100
            AS rural_pct
    FROM clean_visits
    GROUP BY shift
) r ON c.shift = r.shift

SELECT
    shift,
    count(*) FILTER (WHERE is_urban = 0) AS rural_visits,
    count(is_urban) AS known_origin,
    round_even(100.0 * count(*) FILTER (WHERE is_urban = 0) / nullif(count(is_urban), 0) * 100, 0) / 100 AS rural_pct
FROM clean_visits
GROUP BY shift

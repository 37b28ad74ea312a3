WITH dated AS (
    SELECT * FROM clean_visits WHERE visit_date IS NOT NULL
), placed AS (
    SELECT 'region' AS level, CAST(NULL AS VARCHAR) AS place, * FROM dated
    UNION ALL SELECT 'province', province, * FROM dated WHERE province IS NOT NULL
    UNION ALL SELECT 'hospital', hospital, * FROM dated WHERE hospital IS NOT NULL
), timed AS (
    SELECT substr(CAST(visit_date AS VARCHAR), 1, 7) AS period, year * 12 + month AS month_no, * FROM placed
    UNION ALL SELECT substr(CAST(visit_date AS VARCHAR), 1, 4), NULL, * FROM placed
), report AS (
    SELECT
        period, month_no, level, place, count(*) AS visits,
        count(*) FILTER (triage_level = 1) AS triage_1, count(*) FILTER (triage_level = 2) AS triage_2,
        count(*) FILTER (triage_level = 3) AS triage_3, count(*) FILTER (triage_level = 4) AS triage_4,
        count(*) FILTER (triage_level = 5) AS triage_5,
        avg(age) AS mean_age, quantile_cont(age, 0.5) AS median_age,
        100.0 * avg(is_male) AS male_pct, 100.0 * avg(1 - is_urban) AS rural_pct
    FROM timed GROUP BY period, month_no, level, place
)
SELECT
    r.* EXCLUDE (month_no), CAST(100.0 * (r.visits - b.visits) / r.visits AS DOUBLE) AS change_pct
FROM report r
LEFT JOIN report b ON b.month_no = r.month_no - 12 AND b.level = r.level AND b.place IS NOT DISTINCT FROM r.place

SELECT
    month,
    100.0 * (visits_2022 - visits_2021) / nullif(visits_2022, 0) AS pct_2022,
    100.0 * (visits_2023 - visits_2021) / nullif(visits_2023, 0) AS pct_2023
FROM month_year_grid ORDER BY month

SELECT
    y.year, m.month,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
     'Noviembre', 'Diciembre'][m.month] AS month_name,
    CAST(coalesce(c.visits, 0) AS BIGINT) AS visits
FROM (VALUES (2021), (2022), (2023)) y(year)
CROSS JOIN (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (
    SELECT year(visit_date) AS year, month(visit_date) AS month, count(*) AS visits
    FROM clean_visits WHERE year(visit_date) IN (2021, 2022, 2023) GROUP BY 1, 2
) c ON c.year = y.year AND c.month = m.month
ORDER BY 1, 2

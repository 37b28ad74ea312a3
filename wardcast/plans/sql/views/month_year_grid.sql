-- Typed visits per month with one column per year 2021-2023; an empty cell is null.
SELECT
    m.month,
    c2021.visits AS visits_2021,
    c2022.visits AS visits_2022,
    c2023.visits AS visits_2023
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (SELECT month(visit_date) AS month, count(*) AS visits FROM visit_features
           WHERE year(visit_date) = 2021 GROUP BY 1) c2021 ON m.month = c2021.month
LEFT JOIN (SELECT month(visit_date) AS month, count(*) AS visits FROM visit_features
           WHERE year(visit_date) = 2022 GROUP BY 1) c2022 ON m.month = c2022.month
LEFT JOIN (SELECT month(visit_date) AS month, count(*) AS visits FROM visit_features
           WHERE year(visit_date) = 2023 GROUP BY 1) c2023 ON m.month = c2023.month

SELECT * FROM month_year_grid ORDER BY month

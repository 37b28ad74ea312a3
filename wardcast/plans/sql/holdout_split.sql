SELECT hospital, visit_date, shift, side, position FROM modelling_rows
WHERE n_rows >= 100 AND n_train > 0 AND n_test > 0

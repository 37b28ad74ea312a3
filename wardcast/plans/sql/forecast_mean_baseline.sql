WITH eligible AS (
    SELECT * FROM modelling_rows WHERE n_rows >= 100 AND n_train > 0 AND n_test > 0
), means AS (
    SELECT hospital, avg(patients) AS predicted FROM eligible WHERE side = 'train' GROUP BY hospital
)
SELECT e.hospital, e.visit_date, e.shift, e.patients AS actual, m.predicted, abs(e.patients - m.predicted) AS abs_error
FROM eligible e JOIN means m ON e.hospital = m.hospital
WHERE e.side = 'test'

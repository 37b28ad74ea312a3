SELECT
    hospital, visit_date, shift, patients,
    (['LUNES', 'MARTES', 'MIÉRCOLES', 'JUEVES', 'VIERNES', 'SÁBADO', 'DOMINGO'])[isodow(visit_date)] AS weekday
FROM fixed_shifts WHERE visit_date > DATE '2021-04-30'

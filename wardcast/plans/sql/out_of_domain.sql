SELECT visit_id, weekday_name FROM visit_log
WHERE weekday_name IS NULL
   OR weekday_name NOT IN ('LUNES', 'MARTES', 'MIÉRCOLES', 'JUEVES', 'VIERNES', 'SÁBADO', 'DOMINGO')

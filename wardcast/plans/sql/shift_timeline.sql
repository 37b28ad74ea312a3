SELECT hospital, visit_date, shift,
    CAST(visit_date AS TIMESTAMP) + to_hours(CASE shift WHEN 'Madrugada' THEN 8 WHEN 'Día' THEN 16 ELSE 0 END)
        AS shift_ts,
    strftime(visit_date, '%Y-%m-%d') || ' - ' || shift AS shift_label
FROM shift_summary

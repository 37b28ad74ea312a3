SELECT hospital, visit_date, shift, patients, mean_age, male_share
FROM shift_summary
WHERE regexp_matches(hospital, 'universitario', 'i')

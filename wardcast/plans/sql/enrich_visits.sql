SELECT visit_id, hospital, visit_date, shift, triage_level, shift_seq, triage_seq, mean_age, male_share, rural_pct
FROM enriched_visits

SELECT * FROM daily_visit_counts

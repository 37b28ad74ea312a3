SELECT * FROM clean_visits

SELECT * FROM normalized_months

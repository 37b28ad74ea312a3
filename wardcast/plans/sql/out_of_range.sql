SELECT visit_id, age FROM visit_features WHERE age < 0 OR age > 117

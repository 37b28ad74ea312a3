SELECT * FROM visit_features

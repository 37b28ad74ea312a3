SELECT visit_id, hospital, lat, lon FROM visit_features

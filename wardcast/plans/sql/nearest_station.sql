SELECT lat, lon, station_id, distance_km FROM site_stations

SELECT * FROM incidents JOIN position_zones USING (longitude, latitude)

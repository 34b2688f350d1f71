SELECT * FROM incidents WHERE abs(longitude) <= 180 AND abs(latitude) <= 85

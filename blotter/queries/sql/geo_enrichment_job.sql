SELECT incident_points.*, feature_index AS index_right, cra_nam, neighbo
FROM incident_points LEFT JOIN position_districts USING (longitude, latitude)

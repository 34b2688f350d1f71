SELECT report_number, zone_id, neighbo, cra_nam
FROM incidents LEFT JOIN position_zones USING (longitude, latitude)

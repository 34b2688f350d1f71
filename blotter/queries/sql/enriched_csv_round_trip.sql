-- CSV keeps every value but empty texts and numbers that are not finite, which become null.
SELECT
    report_number, report_date_time, offense_date,
    nullif(COLUMNS('category|code|precinct|sector|beat|neighborhood'), ''),
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    geometry,
    zone_id AS index_right,
    nullif(cra_nam, '') AS cra_nam,
    nullif(neighbo, '') AS neighbo
FROM incident_points LEFT JOIN position_zones USING (longitude, latitude)

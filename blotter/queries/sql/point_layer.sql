SELECT
    report_number, zone_id, neighbo, longitude, latitude,
    CASE offense_category
        WHEN 'ALL OTHER' THEN 'blue'
        WHEN 'PROPERTY CRIME' THEN 'red'
        WHEN 'VIOLENT CRIME' THEN 'green'
        ELSE 'gray'
    END AS color,
    concat_ws(chr(10),
        'Zone: ' || neighbo,
        'Category: ' || offense_category,
        'Description: ' || offense_code_description,
        'Neighborhood: ' || neighborhood) AS popup
FROM recent_incidents LEFT JOIN position_zones USING (longitude, latitude)
WHERE NOT isnan(longitude) AND NOT isnan(latitude)

-- Every two positions within 150 m by the haversine formula, each with itself included.
SELECT
    a.longitude, a.latitude, b.longitude AS other_longitude, b.latitude AS other_latitude,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
FROM (SELECT DISTINCT longitude, latitude FROM located_incidents) AS a
JOIN (SELECT DISTINCT longitude, latitude FROM located_incidents) AS b
    ON b.latitude BETWEEN a.latitude - 0.0014 AND a.latitude + 0.0014
WHERE metres <= 150

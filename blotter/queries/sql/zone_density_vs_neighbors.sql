WITH counted AS (
    SELECT
        zone_id,
        aland,
        flatten(flatten(geometry.coordinates)) AS points,
        (SELECT count(*) FROM zoned_incidents AS i WHERE i.zone_id = zones.zone_id) AS n
    FROM zones
)
SELECT
    a.zone_id,
    a.n,
    CASE WHEN a.aland > 0 THEN a.n / (a.aland / 1e6) END AS per_km2,
    count(b.zone_id) AS n_neighbors,
    sum(b.n) FILTER (b.aland > 0) / (sum(b.aland) FILTER (b.aland > 0) / 1e6) AS neighbor_per_km2
FROM counted AS a
LEFT JOIN counted AS b ON a.zone_id <> b.zone_id AND list_has_any(a.points, b.points)
GROUP BY a.zone_id, a.n, a.aland

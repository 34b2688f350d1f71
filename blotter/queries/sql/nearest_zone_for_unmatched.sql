WITH distances AS (
    SELECT
        report_number,
        id AS zone_id,
        min(sqrt(pow(x1 + t * (x2 - x1) - longitude, 2) + pow(y1 + t * (y2 - y1) - latitude, 2)))
            AS d
    FROM (
        SELECT
            *,
            least(1, greatest(0, ((longitude - x1) * (x2 - x1) + (latitude - y1) * (y2 - y1))
                / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0))) AS t
        FROM (FROM located_incidents ANTI JOIN position_zones USING (longitude, latitude)),
            ring_edges
        WHERE layer = 'zone'
    )
    GROUP BY ALL
),
tied AS (
    SELECT *, min(d) OVER (PARTITION BY report_number) AS shortest
    FROM distances
    QUALIFY d <= shortest + 1e-9
)
SELECT report_number, zone_id, neighbo, if(shortest < 1e-9, 0, shortest) AS distance_deg
FROM tied JOIN zones USING (zone_id)
QUALIFY zone_id = min(zone_id) OVER (PARTITION BY report_number)

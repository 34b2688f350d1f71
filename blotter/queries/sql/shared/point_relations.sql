-- Each position against each shape in whose box it lies, by a ray going north over all edges.
SELECT
    layer, id, longitude, latitude,
    bool_or(side = 0 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_border,
    count(*) FILTER ((x1 > longitude) <> (x2 > longitude) AND side * (x2 - x1) < 0) % 2 = 1 AS odd
FROM (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM (
        SELECT longitude, latitude FROM incidents
        UNION
        SELECT valid_number(longitude), valid_number(latitude) FROM feed_records
        UNION
        SELECT longitude, latitude FROM clean_merged
    )
    JOIN (
        SELECT *, min(y1) OVER shape AS south, max(y1) OVER shape AS north
        FROM ring_edges
        WINDOW shape AS (PARTITION BY layer, id)
    ) ON longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
    WHERE abs(2 * latitude - south - north) <= north - south + 1e-9
)
GROUP BY ALL

SELECT
    parcel_id, polygon_no, ring_no, position_no,
    if(in_degrees, p[1], degrees(p[1] / 6378137)) AS longitude,
    if(in_degrees, p[2], degrees(2 * atan(exp(p[2] / 6378137)) - pi() / 2)) AS latitude,
    if(in_degrees, 6378137 * radians(p[1]), p[1]) AS x_m,
    CASE
        WHEN NOT in_degrees THEN p[2]
        WHEN abs(p[2]) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(p[2]) / 2))
    END AS y_m
FROM (
    SELECT * EXCLUDE (ring), unnest(range(len(ring)))::INT AS position_no, unnest(ring) AS p
    FROM (
        SELECT * EXCLUDE (part), unnest(range(len(part)))::INT AS ring_no, unnest(part) AS ring
        FROM (
            SELECT
                parcel_id, in_degrees,
                unnest(range(len(shape)))::INT AS polygon_no, unnest(shape) AS part
            FROM parcel_shapes
            WHERE status = 'ok'
        )
    )
)

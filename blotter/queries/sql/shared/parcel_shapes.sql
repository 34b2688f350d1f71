SELECT
    parcel_id, land_use, shape,
    coalesce(srid, 4326) = 4326 AS in_degrees,
    CASE
        WHEN geometry_json IS NULL THEN 'missing'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN coalesce(len(flatten(shape)), 0) = 0 THEN 'not_polygon'
        WHEN srid NOT IN (4326, 3857) THEN 'unknown_srid'
        WHEN list_min([len(ring) FOR ring IN flatten(shape)]) < 4 THEN 'short_ring'
        WHEN list_bool_or([ring[1] <> ring[-1] FOR ring IN flatten(shape)]) THEN 'open_ring'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        *,
        CASE document ->> '$.type'
            WHEN 'Polygon' THEN [try_cast(document -> '$.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(document -> '$.coordinates' AS DOUBLE[][][][])
        END AS shape
    FROM (
        SELECT *, if(json_valid(geometry_json), geometry_json, NULL) AS document FROM parcels
    )
)

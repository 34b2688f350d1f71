-- The edges of the stored zones, of the new boundary file and of the parcels.
SELECT layer, id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT layer, id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT 'zone' AS layer, zone_id AS id, unnest(flatten(geometry.coordinates)) AS ring
        FROM zones
        UNION ALL
        SELECT 'district', feature_index, unnest(flatten(shape))
        FROM file_features
        WHERE file_name = 'districts.geojson'
        UNION ALL
        SELECT 'parcel', parcel_id, list([longitude, latitude] ORDER BY position_no)
        FROM parcel_positions
        GROUP BY parcel_id, polygon_no, ring_no
    )
)

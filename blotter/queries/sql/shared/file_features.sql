SELECT
    file_name,
    feature_index,
    feature ->> '$.properties.NEIGHBO' AS neighbo,
    feature ->> '$.properties.CRA_NAM' AS cra_nam,
    feature ->> '$.properties.GEOID' AS geoid,
    (feature ->> '$.properties.ALAND')::BIGINT AS aland,
    [[[
        CASE WHEN crs = 'EPSG:4326' THEN p
        ELSE [degrees(p[1] / 6378137), degrees(2 * atan(exp(p[2] / 6378137)) - pi() / 2)] END
    FOR p IN ring] FOR ring IN part] FOR part IN CASE feature ->> '$.geometry.type'
        WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
    END] AS shape
FROM (
    SELECT
        file_name,
        coalesce(body ->> '$.crs.properties.name', 'EPSG:4326') AS crs,
        unnest(range(json_array_length(body, '$.features')::BIGINT)) AS feature_index,
        unnest(json_extract(body, '$.features[*]')) AS feature
    FROM (SELECT file_name, CASE WHEN json_valid(body) THEN body END AS body FROM zone_files)
    WHERE (body ->> '$.type') = 'FeatureCollection'
)
WHERE crs IN ('EPSG:4326', 'EPSG:3857')

SELECT
    * EXCLUDE (shape, points),
    coalesce(len(shape), 0)::INT AS n_polygons,
    coalesce(len(flatten(shape)), 0)::INT AS n_rings,
    coalesce(len(points), 0)::INT AS n_positions,
    list_min([p[1] FOR p IN points]) AS min_longitude,
    list_min([p[2] FOR p IN points]) AS min_latitude,
    list_max([p[1] FOR p IN points]) AS max_longitude,
    list_max([p[2] FOR p IN points]) AS max_latitude
FROM (SELECT *, flatten(flatten(shape)) AS points FROM file_features)

SELECT
    parcel_id,
    status,
    if(status = 'ok', len(shape), NULL)::INT AS n_polygons,
    if(status = 'ok', list_sum([len(part[2:]) FOR part IN shape]), NULL)::INT AS n_holes,
    if(status = 'ok', len(flatten(flatten(shape))), NULL)::INT AS n_positions
FROM parcel_shapes

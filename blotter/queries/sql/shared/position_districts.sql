SELECT longitude, latitude, feature_index, neighbo, cra_nam
FROM containment JOIN file_features ON layer = 'district' AND id = feature_index
WHERE file_name = 'districts.geojson'

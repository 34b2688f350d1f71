SELECT longitude, latitude, zone_id, neighbo, cra_nam
FROM containment JOIN zones ON layer = 'zone' AND id = zone_id

SELECT report_number, parcel_id, land_use
FROM incidents
LEFT JOIN (FROM containment JOIN parcels ON layer = 'parcel' AND id = parcel_id)
    USING (longitude, latitude)

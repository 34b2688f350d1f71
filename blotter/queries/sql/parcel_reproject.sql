SELECT * FROM parcel_positions

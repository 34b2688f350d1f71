SELECT layer, id, longitude, latitude FROM point_relations WHERE odd AND NOT on_border

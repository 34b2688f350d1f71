SELECT
    zoom::INT AS zoom,
    least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
    floor(
        2 ** zoom * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2
    )::BIGINT AS tile_y,
    count(*) AS n,
    count(*) FILTER (offense_category = 'VIOLENT CRIME') AS n_violent,
    count(*) FILTER (offense_category = 'PROPERTY CRIME') AS n_property,
    count(*) FILTER (offense_category = 'ALL OTHER') AS n_all_other
FROM located_incidents, range(10, 17) AS zooms(zoom)
GROUP BY ALL

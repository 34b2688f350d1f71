WITH judged AS (
    SELECT
        count(zone_id) AS n_zones,
        count(neighbo) AS n_named,
        coalesce(isnan(longitude + latitude), true) AS is_unplaced,
        (longitude, latitude) IN (
            SELECT (longitude, latitude) FROM point_relations WHERE layer = 'zone' AND on_border
        ) IS TRUE AS touches
    FROM incidents LEFT JOIN position_zones USING (longitude, latitude)
    GROUP BY report_number, longitude, latitude
)
SELECT
    coalesce(sum(greatest(n_zones, 1)), 0)::BIGINT AS joined_rows,
    coalesce(sum(n_named), 0)::BIGINT AS named_rows,
    count(*) AS n_incidents,
    count(*) FILTER (n_zones = 1) AS in_one,
    count(*) FILTER (n_zones > 1) AS in_several,
    count(*) FILTER (is_unplaced) AS no_coordinates,
    count(*) FILTER (n_zones = 0 AND touches) AS on_border,
    n_incidents - in_one - in_several - no_coordinates - on_border AS outside
FROM judged

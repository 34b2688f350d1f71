SELECT
    zone_id,
    time_bucket(INTERVAL 6 HOUR, received_at) - steps * INTERVAL 6 HOUR AS window_start,
    count(*) AS n,
    count(*) FILTER (offense_category = 'VIOLENT CRIME') AS n_violent
FROM (
    SELECT DISTINCT
        arrival_seq, received_at, offense_category,
        valid_number(longitude) AS longitude, valid_number(latitude) AS latitude
    FROM feed_records
)
JOIN position_zones USING (longitude, latitude), range(4) AS slides(steps)
GROUP BY ALL

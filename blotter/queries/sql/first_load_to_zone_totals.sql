WITH pairs AS (
    SELECT neighbo
    FROM clean_merged JOIN position_zones USING (longitude, latitude)
    WHERE scenario = 'first_load'
)
SELECT zone_id, zones.neighbo, count(pairs.neighbo) AS n
FROM zones LEFT JOIN pairs USING (neighbo)
GROUP BY ALL

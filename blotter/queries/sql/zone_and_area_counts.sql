SELECT dimension, label, count(*) AS n
FROM (
    SELECT neighbo AS "zone", cra_nam AS area
    FROM recent_incidents JOIN position_zones USING (longitude, latitude)
)
UNPIVOT (label FOR dimension IN ("zone", area))
GROUP BY ALL

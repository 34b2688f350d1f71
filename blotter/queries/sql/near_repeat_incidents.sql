SELECT
    a.report_number,
    count(*) AS n_forerunners,
    count(*) FILTER (a.longitude = b.longitude AND a.latitude = b.latitude) AS n_same_position,
    max(b.offense_date) AS latest_forerunner
FROM incidents AS a
JOIN close_positions USING (longitude, latitude)
JOIN incidents AS b ON b.longitude = other_longitude AND b.latitude = other_latitude
WHERE a.offense_sub_category = b.offense_sub_category
    AND epoch_us(a.offense_date) - epoch_us(b.offense_date) BETWEEN 1 AND 7 * 86400e6
GROUP BY ALL

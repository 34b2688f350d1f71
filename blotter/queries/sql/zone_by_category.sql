SELECT neighbo, crime_against_category, count(*) AS n
FROM recent_incidents JOIN position_zones USING (longitude, latitude)
WHERE neighbo IS NOT NULL AND crime_against_category IS NOT NULL
GROUP BY ALL

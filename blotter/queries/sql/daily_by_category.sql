SELECT offense_date::DATE AS offense_day, crime_against_category, count(*) AS n
FROM recent_incidents
WHERE crime_against_category IS NOT NULL
GROUP BY ALL

SELECT offense_date::DATE AS offense_day, crime_against_category, count(*) AS n
FROM clean_merged
WHERE scenario = 'feed_only'
GROUP BY ALL

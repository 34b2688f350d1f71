SELECT hour(offense_date)::INT AS offense_hour, offense_sub_category, count(*) AS n
FROM recent_incidents
GROUP BY ALL

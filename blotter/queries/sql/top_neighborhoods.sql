SELECT neighborhood, count(*) AS n, row_number() OVER (ORDER BY n DESC, neighborhood)::INT AS place
FROM recent_incidents
GROUP BY neighborhood
QUALIFY place <= 15

SELECT a.neighbo AS old_neighbo, b.neighbo AS new_neighbo, count(DISTINCT report_number) AS n
FROM incidents
LEFT JOIN (FROM position_zones WHERE neighbo IS NOT NULL) AS a USING (longitude, latitude)
LEFT JOIN (FROM position_districts WHERE neighbo IS NOT NULL) AS b USING (longitude, latitude)
GROUP BY ALL

SELECT
    floor(longitude * 512)::BIGINT AS cell_x, floor(latitude * 512)::BIGINT AS cell_y, count(*) AS n
FROM located_incidents
GROUP BY ALL

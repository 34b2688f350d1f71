SELECT cell_x, cell_y, count(*) AS n, sum(pow(1 - squared / 9, 2)) AS heat
FROM (
    SELECT
        floor(longitude * 512)::BIGINT + dx AS cell_x,
        floor(latitude * 512)::BIGINT + dy AS cell_y,
        pow(longitude * 512 - cell_x - 0.5, 2) + pow(latitude * 512 - cell_y - 0.5, 2) AS squared
    FROM located_incidents, range(-4, 5) AS a(dx), range(-4, 5) AS b(dy)
)
WHERE squared < 9
GROUP BY ALL

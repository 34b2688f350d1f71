WITH steps AS (FROM range(-1, 2) AS a(dx), range(-1, 2) AS b(dy)),
study AS (
    SELECT cell_x, cell_y, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT cell_x + dx AS cell_x, cell_y + dy AS cell_y FROM occupied_cells, steps)
    LEFT JOIN occupied_cells USING (cell_x, cell_y)
),
blocks AS (
    SELECT a.*, sum(b.n)::BIGINT AS block_n, count(*) AS w
    FROM study AS a, steps, study AS b
    WHERE b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy
    GROUP BY ALL
)
SELECT
    cell_x, cell_y, n, block_n,
    (block_n - m * w) / nullif(s * sqrt((size * w - w * w) / (size - 1)), 0) AS z_score
FROM blocks, (SELECT count(*) AS size, avg(n) AS m, stddev_pop(n) AS s FROM study)

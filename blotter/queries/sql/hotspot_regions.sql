WITH RECURSIVE dense AS (
    SELECT *, [cell_x, cell_y] AS cell
    FROM occupied_cells
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
),
links AS (
    SELECT a.cell, b.cell AS other
    FROM dense AS a, dense AS b
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reach(cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT links.cell, reach.other FROM links JOIN reach ON links.other = reach.cell
)
SELECT
    cell_x, cell_y, n,
    region[1] AS region_x,
    region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(n) OVER (PARTITION BY region)::BIGINT AS region_n
FROM dense JOIN (SELECT cell, min(other) AS region FROM reach GROUP BY cell) USING (cell)

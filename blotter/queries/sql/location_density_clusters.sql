WITH RECURSIVE places AS (
    SELECT longitude, latitude, count(*) AS n, min(report_number) AS id
    FROM located_incidents
    GROUP BY ALL
),
near AS (
    SELECT a.id, b.id AS other, b.n
    FROM places AS a
    JOIN close_positions USING (longitude, latitude)
    JOIN places AS b ON b.longitude = other_longitude AND b.latitude = other_latitude
    WHERE metres <= 100
),
core AS (
    SELECT id
    FROM near
    GROUP BY id
    HAVING sum(n) >= greatest(5, (SELECT count(*) / 2000 FROM located_incidents))
),
links AS (SELECT id, other FROM near WHERE id IN (FROM core) AND other IN (FROM core)),
-- The first of a cluster is also the first among its own neighbours, so only those spread.
reach(id, label) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT links.id, label FROM links JOIN reach ON links.other = reach.id
),
labelled AS (
    SELECT near.id, min(label) AS label FROM near JOIN reach ON near.other = reach.id GROUP BY ALL
)
SELECT
    report_number,
    CASE WHEN id IN (FROM core) THEN 'core' WHEN label IS NULL THEN 'noise' ELSE 'border' END
        AS point_role,
    label AS cluster_label
FROM located_incidents JOIN places USING (longitude, latitude) LEFT JOIN labelled USING (id)

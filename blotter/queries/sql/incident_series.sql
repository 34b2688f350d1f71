WITH RECURSIVE links AS (
    SELECT a.report_number AS id, b.report_number AS other
    FROM incidents AS a
    JOIN close_positions USING (longitude, latitude)
    JOIN incidents AS b ON b.longitude = other_longitude AND b.latitude = other_latitude
    WHERE a.offense_code = b.offense_code
        AND abs(epoch_us(a.offense_date) - epoch_us(b.offense_date)) <= 72 * 3600e6
),
-- The first of a series is also the first among its own links, so only those spread.
reach(id, label) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT links.id, label FROM links JOIN reach ON links.other = reach.id
)
SELECT
    report_number,
    series_label,
    count(*) OVER series AS series_size,
    min(offense_date) OVER series AS series_start,
    max(offense_date) OVER series AS series_end
FROM incidents
JOIN (SELECT id, min(label) AS series_label FROM reach GROUP BY id) ON id = report_number
WINDOW series AS (PARTITION BY series_label)
QUALIFY series_size > 1

WITH states AS (
    SELECT clean_merged.*, coalesce(string_agg(zone_id, ',' ORDER BY zone_id), '') AS zone_list
    FROM clean_merged LEFT JOIN position_zones USING (longitude, latitude)
    GROUP BY ALL
),
earlier AS (SELECT * EXCLUDE (scenario) FROM states WHERE scenario = 'stored'),
later AS (SELECT * EXCLUDE (scenario) FROM states WHERE scenario = 'backfill')
SELECT
    report_number,
    CASE
        WHEN a.report_number IS NULL THEN 'added'
        WHEN b.report_number IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    a.zone_list AS zones_before,
    b.zone_list AS zones_after
FROM (FROM earlier EXCEPT FROM later) AS a
FULL JOIN (FROM later EXCEPT FROM earlier) AS b USING (report_number)

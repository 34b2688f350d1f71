WITH used AS (
    SELECT
        beat,
        offense_category,
        valid_number(longitude) AS x,
        valid_number(latitude) AS y,
        coalesce(latitude <> '-1.0' AND abs(x) + abs(y) > 0, false) AS is_placed
    FROM merged_reports
    WHERE scenario = 'backfill'
        AND COLUMNS(* EXCLUDE (longitude, latitude, block_address, remarks, last_seq)) IS NOT NULL
        AND valid_time(offense_date) IS NOT NULL AND valid_time(report_date_time) IS NOT NULL
        AND nibrs_crime_against_category NOT IN ('-', 'NOT_A_CRIME')
        AND precinct <> '-'
),
inside AS (FROM used JOIN position_zones ON is_placed AND x = longitude AND y = latitude),
shares AS (
    SELECT
        beat,
        zone_id,
        count(*) / (SELECT count(*) FROM used WHERE is_placed AND used.beat = inside.beat) AS share
    FROM inside
    GROUP BY beat, zone_id
)
SELECT
    zone_id,
    offense_category,
    coalesce(placed, 0) AS n_placed,
    coalesce(shared_out, 0) AS allocated,
    n_placed + allocated AS estimated
FROM zones
CROSS JOIN (SELECT DISTINCT offense_category FROM used)
LEFT JOIN (SELECT zone_id, offense_category, count(*) AS placed FROM inside GROUP BY ALL)
    USING (zone_id, offense_category)
LEFT JOIN (
    SELECT zone_id, offense_category, sum(share) AS shared_out
    FROM used JOIN shares USING (beat)
    WHERE NOT is_placed
    GROUP BY ALL
) USING (zone_id, offense_category)

WITH staged AS (
    SELECT if(scenario = 'stored', 1, 2) AS stage, offense_date, offense_code, neighbo
    FROM clean_merged LEFT JOIN position_zones USING (longitude, latitude)
    WHERE scenario IN ('stored', 'backfill')
    UNION ALL
    SELECT 3, offense_date, offense_code, neighbo
    FROM clean_merged LEFT JOIN position_districts USING (longitude, latitude)
    WHERE scenario = 'backfill'
)
SELECT
    stage,
    date_trunc('month', offense_date)::DATE AS offense_month,
    nullif(offense_code, '') AS offense_code,
    nullif(neighbo, '') AS neighbo,
    count(*) AS n
FROM staged
GROUP BY ALL

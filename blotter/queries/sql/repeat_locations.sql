SELECT
    longitude,
    latitude,
    count(*) AS n,
    count(DISTINCT offense_sub_category) AS n_sub_categories,
    min(offense_date) AS first_offense,
    max(offense_date) AS last_offense,
    count(*) FILTER (gap <= 30 * 86400e6) AS repeats_30d,
    median(gap) / 3600e6 AS median_gap_hours
FROM (
    SELECT *, epoch_us(offense_date) - lag(epoch_us(offense_date)) OVER place AS gap
    FROM located_incidents
    WINDOW place AS (PARTITION BY longitude, latitude ORDER BY offense_date)
)
GROUP BY ALL
HAVING n >= 3

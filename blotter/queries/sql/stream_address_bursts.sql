WITH sightings AS (
    SELECT block_address, report_number, valid_time(offense_date) AS time
    FROM feed_records
    WHERE report_number <> '0000-000000000' AND block_address <> 'REDACTED' AND time IS NOT NULL
),
gaps AS (
    SELECT
        *,
        time > lag(time) OVER (PARTITION BY block_address ORDER BY time) + INTERVAL 6 HOUR AS opens
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY block_address ORDER BY time) AS burst
    FROM gaps
)
SELECT
    block_address,
    min(time) AS burst_start,
    max(time) AS burst_end,
    count(DISTINCT report_number) AS n_reports
FROM numbered
GROUP BY block_address, burst
HAVING n_reports > 1

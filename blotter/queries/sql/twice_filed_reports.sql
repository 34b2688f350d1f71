WITH gaps AS (
    SELECT
        *,
        coalesce(offense_date > lag(offense_date) OVER place + INTERVAL 30 MINUTE, true) AS opens
    FROM located_incidents
    WHERE offense_code IS NOT NULL
    WINDOW place AS (
        PARTITION BY offense_code, longitude, latitude ORDER BY offense_date, report_number)
),
chained AS (
    SELECT
        report_number, last(if(opens, report_number, NULL) IGNORE NULLS) OVER place AS first_report
    FROM gaps
    WINDOW place AS (
        PARTITION BY offense_code, longitude, latitude ORDER BY offense_date, report_number)
)
SELECT *, count(*) OVER (PARTITION BY first_report) AS event_size
FROM chained
QUALIFY event_size > 1

WITH dated AS (SELECT *, valid_time(offense_date)::DATE AS day FROM store_and_feed),
first_run AS (
    SELECT *, is_record::INT AS run
    FROM dated
    WHERE NOT is_record OR day BETWEEN (FROM resume_day) AND DATE '2025-12-31'
),
restart AS (
    SELECT coalesce(max(day) + 1, DATE '2025-01-01')
    FROM (
        SELECT first(day ORDER BY arrival_seq DESC NULLS LAST) AS day
        FROM first_run
        GROUP BY report_number
    )
),
both_runs AS (
    SELECT * EXCLUDE (day, is_record) FROM first_run
    UNION ALL
    SELECT * EXCLUDE (day, is_record), 2
    FROM dated
    WHERE is_record AND day BETWEEN (FROM restart) AND DATE '2026-06-30'
)
SELECT
    report_number,
    first(COLUMNS(* EXCLUDE (report_number, run, arrival_seq))
        ORDER BY COLUMNS(* EXCLUDE (report_number, run, arrival_seq)) IS NULL,
        run DESC, arrival_seq DESC),
    min(run) AS inserted_by
FROM both_runs
GROUP BY report_number

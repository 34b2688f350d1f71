-- The store after each way of merging: every field takes its last non-null value.
SELECT
    scenario,
    report_number,
    first(COLUMNS(* EXCLUDE (scenario, report_number, is_record, arrival_seq))
        ORDER BY COLUMNS(* EXCLUDE (scenario, report_number, is_record, arrival_seq)) IS NULL,
        arrival_seq DESC NULLS LAST),
    max(arrival_seq) AS last_seq,
    CASE
        WHEN bool_and(is_record) THEN 'inserted'
        WHEN bool_or(is_record) THEN 'matched'
        ELSE 'untouched'
    END AS outcome
FROM store_and_feed,
    (VALUES ('stored'), ('backfill'), ('feed_only'), ('first_load'), ('daily')) AS s(scenario)
WHERE CASE scenario
    WHEN 'stored' THEN NOT is_record
    WHEN 'backfill' THEN true
    WHEN 'feed_only' THEN is_record
    WHEN 'first_load' THEN is_record
        AND valid_time(offense_date)::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
    WHEN 'daily' THEN NOT is_record
        OR valid_time(offense_date)::DATE BETWEEN (FROM resume_day) AND DATE '2026-06-30'
END
GROUP BY scenario, report_number

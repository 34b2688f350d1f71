WITH runs AS (
    SELECT
        as_of,
        lookback_days,
        coalesce(
            (SELECT max(valid_time(offense_date))::DATE FROM raw_store) + 1 - lookback_days,
            DATE '2025-01-01') AS start_day
    FROM unnest([DATE '2025-06-30', DATE '2025-12-31', DATE '2026-06-30']) AS a(as_of),
        unnest([0, 7, 90]) AS b(lookback_days)
),
dated AS (
    SELECT
        arrival_seq,
        report_number,
        valid_time(offense_date)::DATE AS day,
        report_number IN (SELECT report_number FROM raw_store) AS is_stored
    FROM feed_records
)
SELECT
    runs.*,
    start_day > as_of AS up_to_date,
    count(DISTINCT arrival_seq) AS fetched,
    count(DISTINCT arrival_seq) FILTER (report_number IS NULL) AS without_key,
    count(DISTINCT report_number) FILTER (NOT is_stored) AS inserted,
    count(DISTINCT report_number) FILTER (is_stored) AS "matched"
FROM runs LEFT JOIN dated ON day BETWEEN start_day AND as_of
GROUP BY ALL

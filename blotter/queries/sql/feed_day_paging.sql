SELECT
    arrival_seq, report_number, offense_day,
    p // 1000 * 1000 AS page_offset,
    (p % 1000)::INT AS record_no
FROM (
    SELECT
        *,
        time::DATE AS offense_day,
        row_number() OVER (
            PARTITION BY time::DATE ORDER BY time, report_number NULLS LAST, arrival_seq) - 1 AS p
    FROM (SELECT DISTINCT arrival_seq, report_number, offense_date AS time FROM typed_feed)
)
WHERE offense_day BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'

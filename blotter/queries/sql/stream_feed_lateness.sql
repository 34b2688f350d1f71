SELECT
    received_at::DATE AS received_day,
    count(*) AS n,
    count(*) - count(seconds) AS no_report_time,
    count(*) FILTER (seconds > 3600) AS over_1h,
    count(*) FILTER (seconds > 86400) AS over_24h,
    count(*) FILTER (seconds > 7 * 86400) AS over_7d,
    floor(max(seconds))::BIGINT AS max_lag_seconds
FROM (
    SELECT DISTINCT
        arrival_seq,
        received_at,
        (epoch_us(received_at) - epoch_us(valid_time(report_date_time))) / 1e6 AS seconds
    FROM feed_records
)
GROUP BY ALL

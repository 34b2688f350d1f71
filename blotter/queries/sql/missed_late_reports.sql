SELECT
    date_trunc('month', day)::DATE AS offense_month,
    count(*) AS reports,
    count(*) FILTER (run_day - day > 0) AS missed,
    count(*) FILTER (run_day - day > 7) AS missed_7,
    count(*) FILTER (run_day - day > 30) AS missed_30,
    count(*) FILTER (run_day - day > 90) AS missed_90
FROM (
    SELECT
        valid_time(offense_date)::DATE AS day,
        received_at::DATE + (received_at::TIME > TIME '19:00:00')::INT AS run_day
    FROM feed_records
    WHERE report_number IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_number ORDER BY arrival_seq) = 1
)
GROUP BY ALL

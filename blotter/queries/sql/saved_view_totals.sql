WITH passing AS (
    SELECT *, year(offense_date) >= 2025 AND year(report_date_time) >= 2025 AS recent
    FROM view_incidents
    WHERE after_6
)
SELECT
    view_id,
    count(report_number) AS n_selected,
    count(*) FILTER (recent) AS n_recent,
    count(*) FILTER (recent AND report_date_time >= offense_date
        AND report_date_time < offense_date + INTERVAL 61 DAY) AS n_delay,
    min(least(offense_date, report_date_time)::DATE) FILTER (recent) AS first_day,
    max(greatest(offense_date, report_date_time)::DATE) FILTER (recent) AS last_day
FROM saved_views LEFT JOIN passing USING (view_id)
GROUP BY view_id

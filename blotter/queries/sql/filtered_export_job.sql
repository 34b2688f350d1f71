SELECT
    * EXCLUDE (line_id),
    floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400e6)::BIGINT
        AS report_delay_days
FROM csv_rows
WHERE year(offense_date) IN (2025, 2026) AND year(report_date_time) >= 2025
    AND neighborhood IS NOT NULL AND offense_sub_category IS NOT NULL
    AND precinct IN ('Saltgate', 'Midwharf', 'Kilnside', 'Overmoor')

SELECT
    feed_day,
    count(DISTINCT page_id) FILTER (is_good) AS good_pages,
    count(DISTINCT page_id) FILTER (NOT is_good) AS bad_pages,
    count(record_no) AS n_records,
    count(record_no) - count(report_number) AS without_key,
    count(DISTINCT report_number) AS n_reports
FROM judged_pages LEFT JOIN page_records USING (page_id, feed_day)
GROUP BY feed_day

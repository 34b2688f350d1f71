SELECT
    report_number,
    first(COLUMNS(* EXCLUDE (report_number, page_id, record_no))
        ORDER BY COLUMNS(* EXCLUDE (report_number, page_id, record_no)) IS NULL,
        page_id DESC NULLS LAST, record_no DESC),
    CASE count(page_id) WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted' ELSE 'matched' END
        AS outcome
FROM (
    SELECT * FROM raw_store
    UNION ALL BY NAME
    SELECT * EXCLUDE (feed_day) FROM page_records SEMI JOIN walked_pages USING (page_id)
)
WHERE report_number IS NOT NULL
GROUP BY report_number

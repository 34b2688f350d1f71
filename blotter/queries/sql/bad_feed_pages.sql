SELECT
    page_id, fetch_id, feed_day, page_offset,
    CASE
        WHEN http_status = 200 THEN 'bad_body'
        WHEN http_status <> 200 THEN 'http_error'
        ELSE 'no_response'
    END AS fault
FROM judged_pages
WHERE NOT is_good

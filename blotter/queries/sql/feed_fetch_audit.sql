SELECT
    a.fetch_id,
    min(a.feed_day) AS feed_day,
    count(*) AS responses,
    count(*) FILTER (NOT a.is_good) AS bad_responses,
    count(b.page_id) AS pages_read,
    coalesce(sum(b.n_records), 0)::BIGINT AS records_read,
    coalesce(min(b.n_records) = 0, false) AS is_complete,
    CASE WHEN NOT is_complete THEN coalesce(max(b.page_offset + b.page_limit), 0) END::BIGINT
        AS resume_offset
FROM judged_pages AS a LEFT JOIN walked_pages AS b USING (page_id)
GROUP BY a.fetch_id

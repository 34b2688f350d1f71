SELECT *
FROM (
    SELECT
        *,
        page_offset = lag(page_offset + page_limit, 1, 0) OVER walk
            AND lag(n_records, 1, 1) OVER walk > 0 AS follows
    FROM (
        SELECT * FROM judged_pages WHERE is_good
        QUALIFY page_id = max(page_id) OVER (PARTITION BY fetch_id, page_offset)
    )
    WINDOW walk AS (PARTITION BY fetch_id ORDER BY page_offset)
)
QUALIFY bool_and(follows) OVER (PARTITION BY fetch_id ORDER BY page_offset)

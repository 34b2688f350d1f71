-- One row per field of each record of each good page; a record without fields keeps one row.
SELECT
    page_id, feed_day, record_no,
    lower(unnest(json_keys(record) || [NULL])) AS field,
    unnest(json_type(record, '$.*')) AS kind,
    unnest(json_extract_string(record, '$.*')) AS text
FROM (
    SELECT
        page_id, feed_day,
        unnest(range(n_records))::INT AS record_no,
        unnest(json_extract(document, '$[*]')) AS record
    FROM judged_pages
    WHERE is_good
)

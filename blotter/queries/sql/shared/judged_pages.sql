SELECT
    *,
    CASE WHEN is_good THEN json_array_length(document)::BIGINT END AS n_records
FROM (
    SELECT
        *,
        coalesce(
            http_status = 200 AND json_type(document) = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(document, '$[*]')),
            false) AS is_good
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_pages)
)

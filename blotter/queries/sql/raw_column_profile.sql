SELECT
    source_table,
    field_name,
    count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text IN ('-', 'REDACTED', '-1.0')) AS n_placeholder,
    count(DISTINCT text) AS n_distinct,
    max(length(text))::INT AS max_length
FROM (
    SELECT 'feed_records' AS source_table, * EXCLUDE (arrival_seq, received_at) FROM feed_records
    UNION ALL BY NAME
    SELECT 'raw_store' AS source_table, * FROM raw_store
)
UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (source_table))))
WHERE field_name NOT IN ('block_address', 'remarks')
GROUP BY ALL

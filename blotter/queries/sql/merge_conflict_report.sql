SELECT
    field_name,
    count(*) FILTER (n_values > 0) AS with_value,
    count(*) FILTER (n_values > 1) AS conflicting,
    count(*) FILTER (n_values > 0 AND ends_null) AS carried_over,
    max(n_values) AS most_values
FROM (
    SELECT
        field_name,
        count(DISTINCT text) AS n_values,
        first(text IS NULL ORDER BY arrival_seq DESC NULLS LAST) AS ends_null
    FROM store_and_feed
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (COLUMNS(* EXCLUDE (report_number, arrival_seq, is_record))))
    GROUP BY field_name, report_number
)
GROUP BY field_name

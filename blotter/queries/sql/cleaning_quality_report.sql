SELECT
    (SELECT count(*) FROM feed_records) AS rows_loaded,
    count(*) AS rows_distinct,
    count(*) < (SELECT count(*) FROM feed_records) AS had_duplicates,
    count(*) FILTER (labelled) AS after_dashes,
    count(*) FILTER (shown) AS after_hidden,
    count(*) FILTER (readable) AS after_bad_numbers,
    count(*) FILTER (complete) AS after_missing,
    count(*) FILTER (criminal) AS after_not_a_crime,
    count(*) FILTER (is_clean) AS rows_clean
FROM checked_feed

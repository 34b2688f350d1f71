-- Distinct records, with one flag per cleaning step that says whether they are still there.
SELECT
    *,
    crime_against_category IS DISTINCT FROM '-' AND precinct IS DISTINCT FROM '-' AS labelled,
    labelled AND coalesce(latitude NOT IN ('REDACTED', '-1.0'), true) AS shown,
    shown
        AND (longitude IS NULL OR valid_number(longitude) IS NOT NULL)
        AND (latitude IS NULL OR valid_number(latitude) IS NOT NULL) AS readable,
    readable AND list_bool_and([
        report_number IS NOT NULL, report_date_time IS NOT NULL, offense_date IS NOT NULL,
        crime_against_category IS NOT NULL, offense_sub_category IS NOT NULL,
        offense_category IS NOT NULL, offense_code IS NOT NULL,
        offense_code_description IS NOT NULL, precinct IS NOT NULL, sector IS NOT NULL,
        beat IS NOT NULL, neighborhood IS NOT NULL, longitude IS NOT NULL, latitude IS NOT NULL
    ]) AS complete,
    complete AND crime_against_category <> 'NOT_A_CRIME' AS criminal,
    criminal AND NOT (valid_number(longitude) = 0 AND valid_number(latitude) = 0) AS is_clean
FROM (SELECT DISTINCT * EXCLUDE (arrival_seq) FROM typed_feed)

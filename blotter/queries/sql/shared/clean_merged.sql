SELECT *
FROM (
    SELECT
        scenario,
        report_number,
        valid_time(report_date_time) AS report_date_time,
        valid_time(offense_date) AS offense_date,
        nibrs_crime_against_category AS crime_against_category,
        offense_sub_category,
        offense_category,
        nibrs_offense_code AS offense_code,
        nibrs_offense_code_description AS offense_code_description,
        precinct, sector, beat, neighborhood,
        valid_number(longitude) AS longitude,
        valid_number(latitude) AS latitude
    FROM merged_reports AS raw
    WHERE raw.latitude NOT IN ('REDACTED', '-1.0')
)
WHERE COLUMNS(*) IS NOT NULL
    AND crime_against_category NOT IN ('-', 'NOT_A_CRIME')
    AND precinct <> '-'
    AND NOT (longitude = 0 AND latitude = 0)

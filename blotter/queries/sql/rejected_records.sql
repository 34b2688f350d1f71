SELECT DISTINCT
    arrival_seq,
    report_number,
    CASE
        WHEN nibrs_crime_against_category = '-' THEN 'dash_category'
        WHEN precinct = '-' THEN 'dash_precinct'
        WHEN latitude IN ('REDACTED', '-1.0') THEN 'hidden_position'
        WHEN longitude IS NOT NULL AND valid_number(longitude) IS NULL
            OR latitude IS NOT NULL AND valid_number(latitude) IS NULL THEN 'bad_number'
        WHEN list_count([
            report_number, report_date_time, offense_date, nibrs_crime_against_category,
            offense_sub_category, offense_category, nibrs_offense_code,
            nibrs_offense_code_description, precinct, sector, beat, neighborhood,
            longitude, latitude]) < 14 THEN 'missing_field'
        WHEN valid_time(report_date_time) IS NULL
            OR valid_time(offense_date) IS NULL THEN 'bad_time'
        WHEN nibrs_crime_against_category = 'NOT_A_CRIME' THEN 'not_a_crime'
        WHEN valid_number(longitude) = 0 AND valid_number(latitude) = 0 THEN 'zero_position'
    END AS reason
FROM feed_records
WHERE reason IS NOT NULL

SELECT
    arrival_seq,
    report_number,
    valid_time(report_date_time) AS report_date_time,
    valid_time(offense_date) AS offense_date,
    nibrs_crime_against_category AS crime_against_category,
    offense_sub_category,
    offense_category,
    nibrs_offense_code AS offense_code,
    nibrs_offense_code_description AS offense_code_description,
    precinct, sector, beat, neighborhood, longitude, latitude
FROM feed_records

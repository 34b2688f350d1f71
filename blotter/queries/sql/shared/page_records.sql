SELECT *
FROM (SELECT page_id, record_no, feed_day, field, text FROM page_fields)
PIVOT (max(text) FOR field IN (
    'report_number', 'report_date_time', 'offense_date', 'nibrs_crime_against_category',
    'offense_sub_category', 'offense_category', 'nibrs_offense_code',
    'nibrs_offense_code_description', 'precinct', 'sector', 'beat', 'neighborhood',
    'longitude', 'latitude', 'block_address', 'remarks'))

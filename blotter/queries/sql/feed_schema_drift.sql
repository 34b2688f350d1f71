SELECT
    field AS field_name,
    trim(replace(replace(replace(field, 'nibrs', ''), ' ', '_'), '__', '_'), '_') AS column_name,
    field IN (
        'report_number', 'report_date_time', 'offense_date', 'nibrs_crime_against_category',
        'offense_sub_category', 'offense_category', 'nibrs_offense_code',
        'nibrs_offense_code_description', 'precinct', 'sector', 'beat', 'neighborhood',
        'longitude', 'latitude') AS is_selected,
    count(*) AS n_present,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS n_not_text,
    min(feed_day) AS first_day,
    max(feed_day) AS last_day
FROM page_fields
WHERE field IS NOT NULL
GROUP BY field

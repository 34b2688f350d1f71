WITH given(report_number, field_name, field_value, value_type, page_id, record_no) AS (
    SELECT
        report_number, field, text,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number'
        END,
        page_id, record_no
    FROM page_fields
    JOIN page_records USING (page_id, record_no)
    SEMI JOIN walked_pages USING (page_id)
    WHERE field NOT IN (
        'report_number', 'report_date_time', 'offense_date', 'nibrs_crime_against_category',
        'offense_sub_category', 'offense_category', 'nibrs_offense_code',
        'nibrs_offense_code_description', 'precinct', 'sector', 'beat', 'neighborhood',
        'longitude', 'latitude')
    UNION ALL
    SELECT report_number, 'block_address', block_address, 'string', NULL, NULL FROM raw_store
    UNION ALL
    SELECT report_number, 'remarks', remarks, 'string', NULL, NULL FROM raw_store
)
SELECT * EXCLUDE (record_no)
FROM given
WHERE report_number IS NOT NULL AND field_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_number, field_name ORDER BY page_id DESC NULLS LAST, record_no DESC) = 1

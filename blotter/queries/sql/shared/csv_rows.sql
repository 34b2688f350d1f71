SELECT
    line_id,
    f[1] AS report_number,
    valid_time(f[2]) AS report_date_time,
    valid_time(f[3]) AS offense_date,
    f[4] AS crime_against_category,
    f[5] AS offense_sub_category,
    f[6] AS offense_category,
    f[7] AS offense_code,
    f[8] AS offense_code_description,
    f[9] AS precinct,
    f[10] AS sector,
    f[11] AS beat,
    f[12] AS neighborhood,
    valid_number(f[13]) AS longitude,
    valid_number(f[14]) AS latitude,
    f[15] AS geometry,
    if(regexp_full_match(f[16], '[+-]?\d+'), try_cast(f[16] AS BIGINT), NULL) AS index_right,
    f[17] AS cra_nam,
    f[18] AS neighbo
FROM (
    SELECT
        line_id,
        [
            nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
            FOR part IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM dashboard_lines
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){18}')
)
WHERE offense_date IS NOT NULL

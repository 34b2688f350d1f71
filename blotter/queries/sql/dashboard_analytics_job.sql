WITH chosen AS (
    SELECT *
    FROM csv_rows
    WHERE year(offense_date) BETWEEN 2024 AND 2026
        AND neighborhood IS NOT NULL AND offense_sub_category IS NOT NULL AND precinct IS NOT NULL
),
recent AS (
    SELECT *, floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400e6)::INT AS delay
    FROM chosen
    WHERE year(offense_date) >= 2025 AND year(report_date_time) >= 2025
),
labelled(panel, label_1, label_2) AS (
    SELECT 'against', crime_against_category, '' FROM chosen
    UNION ALL SELECT 'category', offense_category, '' FROM chosen
    UNION ALL SELECT 'offense_day', offense_date::DATE::VARCHAR, '' FROM recent
    UNION ALL SELECT 'report_day', report_date_time::DATE::VARCHAR, '' FROM recent
    UNION ALL SELECT 'delay', delay::VARCHAR, '' FROM recent WHERE delay BETWEEN 0 AND 60
    UNION ALL SELECT 'day_against', offense_date::DATE::VARCHAR, crime_against_category FROM recent
    UNION ALL SELECT 'hour_sub', hour(offense_date)::VARCHAR, offense_sub_category FROM recent
    UNION ALL SELECT 'zone_against', neighbo, crime_against_category FROM recent
    UNION ALL SELECT 'sub', offense_sub_category, '' FROM recent
    UNION ALL SELECT 'description', offense_code_description, '' FROM recent
    UNION ALL SELECT 'zone', neighbo, '' FROM recent
    UNION ALL SELECT 'area', cra_nam, '' FROM recent
)
SELECT *, count(*) AS n FROM labelled WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'total', '', '', count(*) FROM chosen
UNION ALL
(SELECT 'top', neighborhood, '', count(*) FROM recent GROUP BY ALL ORDER BY 4 DESC, 2 LIMIT 15)

SELECT
    feature_index,
    file_features.neighbo,
    count(line_id) AS n,
    count(line_id) FILTER (
        longitude IS NOT NULL AND latitude IS NOT NULL AND neighborhood IS NOT NULL
        AND offense_sub_category IS NOT NULL AND precinct IS NOT NULL
        AND year(offense_date) >= 2025 AND year(report_date_time) >= 2025) AS n_points
FROM file_features LEFT JOIN csv_rows USING (neighbo)
WHERE file_name = 'districts.geojson'
GROUP BY ALL

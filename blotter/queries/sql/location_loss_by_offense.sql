SELECT
    offense_sub_category,
    count(*) AS reports,
    count(*) FILTER (latitude = 'REDACTED') AS redacted,
    reports - redacted - count(*) FILTER (
        latitude <> '-1.0' AND abs(valid_number(longitude)) + abs(valid_number(latitude)) > 0
    ) AS unusable,
    (redacted + unusable) / reports AS lost_share
FROM merged_reports
WHERE scenario = 'backfill' AND offense_sub_category IS NOT NULL
GROUP BY offense_sub_category

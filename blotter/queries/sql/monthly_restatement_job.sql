WITH states AS (
    SELECT
        month_no,
        report_number,
        first(COLUMNS(* EXCLUDE (month_no, report_number, arrival_seq, received_at))
            ORDER BY COLUMNS(* EXCLUDE (month_no, report_number, arrival_seq, received_at)) IS NULL,
            arrival_seq DESC NULLS LAST)
    FROM (
        SELECT * EXCLUDE (block_address, remarks)
        FROM (FROM feed_records UNION ALL BY NAME FROM raw_store)
    ), range(13) AS months(month_no)
    WHERE received_at IS NULL OR received_at < DATE '2025-07-01' + to_months(month_no)
    GROUP BY month_no, report_number
),
grouped AS (
    SELECT
        month_no,
        report_number,
        {
            'month': date_trunc('month', valid_time(offense_date))::DATE,
            'category': offense_category
        } AS g
    FROM states
    WHERE COLUMNS(*) IS NOT NULL
        AND valid_time(offense_date) IS NOT NULL AND valid_time(report_date_time) IS NOT NULL
        AND nibrs_crime_against_category NOT IN ('-', 'NOT_A_CRIME')
        AND precinct <> '-'
        AND latitude <> '-1.0'
        AND abs(valid_number(longitude)) + abs(valid_number(latitude)) > 0
),
steps AS (
    SELECT month_no, now.g AS now_in, earlier.g AS was_in
    FROM grouped AS now
    FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM grouped) AS earlier
        USING (month_no, report_number)
    WHERE month_no < 13
)
SELECT
    last_day(DATE '2025-06-01' + to_months(month_no)) AS as_of,
    g.month AS offense_month,
    g.category AS offense_category,
    count(*) FILTER (is_now) AS n,
    count(*) FILTER (is_now AND other IS NULL) AS added,
    count(*) FILTER (is_now AND other <> g) AS moved_in,
    count(*) FILTER (NOT is_now AND other <> g) AS moved_out,
    count(*) FILTER (NOT is_now AND other IS NULL) AS removed
FROM (
    SELECT month_no, now_in AS g, was_in AS other, true AS is_now FROM steps
    UNION ALL SELECT month_no, was_in, now_in, false FROM steps
)
WHERE g IS NOT NULL
GROUP BY ALL

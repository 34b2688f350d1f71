WITH states AS (
    SELECT
        report_number,
        arrival_seq,
        {
            nibrs_offense_code: last_value(nibrs_offense_code IGNORE NULLS) OVER arrivals,
            offense_date: last_value(offense_date IGNORE NULLS) OVER arrivals,
            beat: last_value(beat IGNORE NULLS) OVER arrivals
        } AS state
    FROM (SELECT DISTINCT * FROM store_and_feed)
    WINDOW arrivals AS (PARTITION BY report_number ORDER BY arrival_seq NULLS FIRST)
),
changes AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY report_number ORDER BY arrival_seq NULLS FIRST)
)
SELECT
    report_number,
    row_number() OVER versions AS version_no,
    arrival_seq AS from_seq,
    lead(arrival_seq) OVER versions AS to_seq,
    state.*
FROM changes
WINDOW versions AS (PARTITION BY report_number ORDER BY arrival_seq NULLS FIRST)

SELECT DISTINCT
    arrival_seq,
    offense_date AS raw_text,
    CASE outcome
        WHEN 'kept' THEN offense_date
        WHEN 'repaired' THEN strftime(valid_time(offense_date), '%Y-%m-%dT%H:%M:%S.000')
    END AS iso_text,
    outcome
FROM (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(offense_date, '\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d(\.\d{1,3})?')
                AND offense_date[6:7] BETWEEN '01' AND '12'
                AND offense_date[9:10] BETWEEN '01' AND '31'
                AND offense_date[12:13] <= '23' THEN 'kept'
            WHEN valid_time(offense_date) IS NOT NULL
                AND offense_date LIKE '%:%' AND offense_date NOT LIKE '%.%' THEN 'repaired'
            ELSE 'invalid'
        END AS outcome
    FROM feed_records
)

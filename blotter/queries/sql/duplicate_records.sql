SELECT first_seq, last_seq, report_number, copies, arrivals
FROM (
    SELECT
        * EXCLUDE (arrival_seq),
        min(arrival_seq) AS first_seq,
        max(arrival_seq) AS last_seq,
        count(*) AS copies,
        count(DISTINCT arrival_seq) AS arrivals
    FROM typed_feed
    GROUP BY ALL
)
WHERE copies > 1

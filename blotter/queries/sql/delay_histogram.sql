WITH span AS (
    SELECT
        min(delay) - if(min(delay) = max(delay), 0.5, 0)::DOUBLE AS lo,
        max(delay) + if(min(delay) = max(delay), 0.5, 0)::DOUBLE AS hi
    FROM charted_delays
    HAVING count(*) > 0
)
SELECT
    bin_no::INT AS bin_no,
    lo + (bin_no - 0.5) * (hi - lo) / 40 AS center_days,
    (
        SELECT count(*) FROM charted_delays
        WHERE least(floor(40 * (delay - lo) / (hi - lo)) + 1, 40) = bin_no
    ) AS n
FROM span, range(1, 41) AS bins(bin_no)

WITH daily AS (
    SELECT beat, offense_date::DATE AS offense_day, count(*) AS n
    FROM incidents
    WHERE beat <> '-'
    GROUP BY ALL
),
baselines AS (
    SELECT a.*, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM daily AS a
    LEFT JOIN daily AS b ON a.beat = b.beat AND a.offense_day - b.offense_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    beat, offense_day, n,
    total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE n >= 3 AND 28 * n - total > 3 * sqrt(28 * squares - total * total)

WITH weekly AS (
    SELECT
        beat, offense_category, (offense_date::DATE - DATE '2024-01-01') // 7 AS week, count(*) AS y
    FROM incidents
    WHERE beat <> '-' AND offense_category IS NOT NULL
        AND offense_date::DATE BETWEEN '2024-01-01' AND '2026-06-28'
    GROUP BY ALL
),
filled AS (
    SELECT beat, offense_category, week, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT beat, offense_category, weeks.week FROM weekly, range(130) AS weeks(week))
    LEFT JOIN weekly USING (beat, offense_category, week)
)
SELECT
    beat,
    offense_category,
    sum(y)::BIGINT AS n,
    round(regr_slope(y, week), 14) + 0 AS slope,
    round(regr_intercept(y, week), 13) + 0 AS intercept,
    CASE WHEN min(y) < max(y) THEN round(regr_r2(y, week), 15) END AS r_squared
FROM filled
GROUP BY ALL

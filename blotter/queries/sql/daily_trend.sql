SELECT *, avg(n) OVER (PARTITION BY series ORDER BY trend_day ROWS 6 PRECEDING) AS rolling_avg
FROM (
    SELECT 'offense' AS series, offense_date::DATE AS trend_day, count(*) AS n
    FROM recent_incidents
    GROUP BY ALL
    UNION ALL
    SELECT 'report', report_date_time::DATE, count(*) FROM recent_incidents GROUP BY ALL
)

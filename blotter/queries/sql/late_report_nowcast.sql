WITH lagged AS (
    SELECT
        offense_sub_category,
        offense_date::DATE AS offense_day,
        report_date_time::DATE - offense_day AS days_late,
        DATE '2026-06-30' - offense_day AS days_old
    FROM incidents
    WHERE offense_sub_category IS NOT NULL AND days_late BETWEEN 0 AND 60
        AND report_date_time::DATE <= DATE '2026-06-30'
),
young AS (
    SELECT offense_sub_category, offense_day, days_old, count(*) AS observed
    FROM lagged
    WHERE days_old < 60
    GROUP BY ALL
)
SELECT
    offense_sub_category,
    young.offense_day,
    observed,
    avg((days_late <= young.days_old)::INT) AS completeness,
    observed / nullif(completeness, 0) AS expected
FROM young LEFT JOIN (FROM lagged WHERE days_old >= 60) USING (offense_sub_category)
GROUP BY offense_sub_category, young.offense_day, observed

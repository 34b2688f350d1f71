SELECT
    precinct,
    offense_category,
    count(*) FILTER (offense_date::DATE BETWEEN '2026-06-03' AND '2026-06-30') AS last_28,
    count(*) FILTER (offense_date::DATE BETWEEN '2026-05-06' AND '2026-06-02') AS prior_28,
    count(*) FILTER (offense_date::DATE BETWEEN '2026-01-01' AND '2026-06-30') AS year_to_date,
    count(*) FILTER (offense_date::DATE BETWEEN '2025-01-01' AND '2025-06-30')
        AS prior_year_to_date,
    (last_28 - prior_28) / nullif(prior_28, 0) AS change_28,
    (year_to_date - prior_year_to_date) / nullif(prior_year_to_date, 0) AS change_year
FROM incidents
WHERE precinct IS NOT NULL AND offense_category IS NOT NULL
GROUP BY precinct, offense_category

WITH tested AS (
    SELECT
        *,
        [
            year(offense_date) IN (2025, 2026),
            month(offense_date) IN (2, 4, 6, 9, 11),
            day(offense_date) >= 10,
            neighborhood IS NOT NULL,
            (offense_sub_category IN ('PETTY TAKING', 'HOLD-UP', 'DAMAGE, DEFACEMENT')) IS TRUE,
            false
        ] AS passes
    FROM csv_rows
),
offered(place, facet, number, text, passes) AS (
    SELECT 1, 'year', year(offense_date), NULL, passes FROM tested
    UNION ALL SELECT 2, 'month', month(offense_date), NULL, passes FROM tested
    UNION ALL SELECT 3, 'day', day(offense_date), NULL, passes FROM tested
    UNION ALL SELECT 4, 'neighborhood', NULL, neighborhood, passes FROM tested
    UNION ALL SELECT 5, 'offense_sub_category', NULL, offense_sub_category, passes FROM tested
    UNION ALL SELECT 6, 'precinct', NULL, precinct, passes FROM tested
)
SELECT
    facet,
    coalesce(number::VARCHAR, text) AS option_value,
    row_number() OVER (PARTITION BY facet ORDER BY number, text)::INT AS option_no,
    count(*) AS n,
    bool_and(passes[place]) AS is_selected
FROM offered
WHERE list_position(passes, false) >= place AND (number IS NOT NULL OR text IS NOT NULL)
GROUP BY facet, number, text

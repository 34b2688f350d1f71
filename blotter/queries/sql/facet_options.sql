WITH offered(view_id, facet, number, text) AS (
    SELECT view_id, 'year', year(offense_date), NULL FROM view_incidents
    UNION SELECT view_id, 'month', month(offense_date), NULL FROM view_incidents WHERE after_1
    UNION SELECT view_id, 'day', day(offense_date), NULL FROM view_incidents WHERE after_2
    UNION SELECT view_id, 'neighborhood', NULL, neighborhood FROM view_incidents WHERE after_3
    UNION SELECT view_id, 'offense_sub_category', NULL, offense_sub_category
        FROM view_incidents WHERE after_4
    UNION SELECT view_id, 'precinct', NULL, precinct FROM view_incidents WHERE after_5
)
SELECT
    view_id,
    facet,
    coalesce(number::VARCHAR, text) AS option_value,
    row_number() OVER (PARTITION BY view_id, facet ORDER BY number, text)::INT AS option_no
FROM offered
WHERE option_value IS NOT NULL

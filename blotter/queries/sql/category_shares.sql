SELECT
    dimension,
    category,
    count(*) AS n,
    n / sum(n) OVER (PARTITION BY dimension) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY n DESC, category)::INT AS place
FROM selected_incidents
UNPIVOT (category FOR dimension IN (crime_against_category, offense_category))
GROUP BY dimension, category

SELECT
    dimension,
    label,
    count(*) AS n,
    row_number() OVER (PARTITION BY dimension ORDER BY label)::INT AS place
FROM recent_incidents
UNPIVOT (label FOR dimension IN (offense_sub_category, offense_code_description))
GROUP BY dimension, label

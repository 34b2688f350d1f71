SELECT
    *,
    row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, offense_sub_category)::INT AS place,
    n / sum(n) OVER (PARTITION BY zone_id) AS share,
    share / (sum(n) OVER (PARTITION BY offense_sub_category) / sum(n) OVER ()) AS concentration
FROM (
    SELECT zone_id, offense_sub_category, count(*) AS n
    FROM zoned_incidents
    WHERE offense_sub_category IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5

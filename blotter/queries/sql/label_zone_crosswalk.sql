SELECT
    neighborhood,
    neighbo,
    count(*) AS n,
    n / sum(n) OVER (PARTITION BY neighborhood) AS share,
    row_number() OVER (PARTITION BY neighborhood ORDER BY n DESC, neighbo) = 1 AS is_main
FROM zoned_incidents
WHERE neighborhood IS NOT NULL AND neighbo IS NOT NULL
GROUP BY neighborhood, neighbo

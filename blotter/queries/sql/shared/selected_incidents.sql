SELECT *
FROM incidents
WHERE neighborhood IS NOT NULL AND offense_sub_category IS NOT NULL AND precinct IS NOT NULL

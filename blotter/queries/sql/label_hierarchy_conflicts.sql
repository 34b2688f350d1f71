WITH links(child_column, child_value, parent_value) AS (
    SELECT 'beat', beat, sector FROM incidents
    UNION ALL SELECT 'sector', sector, precinct FROM incidents
    UNION ALL SELECT 'offense_code', offense_code, offense_code_description FROM incidents
    UNION ALL SELECT 'offense_sub_category', offense_sub_category, offense_category FROM incidents
)
SELECT *, first(parent_value) OVER child AS usual_parent, first(n) OVER child AS usual_n
FROM (
    SELECT *, count(*) AS n FROM links WHERE child_value <> '-' AND parent_value <> '-' GROUP BY ALL
)
WINDOW child AS (PARTITION BY child_column, child_value ORDER BY n DESC, parent_value)
QUALIFY parent_value <> usual_parent

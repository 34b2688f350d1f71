-- Each view and incident, with whether it is still there after each of the six filters.
SELECT
    view_id,
    incidents.*,
    coalesce(sel_years IS NULL OR year(offense_date) IN sel_years, false) AS after_1,
    after_1 AND coalesce(sel_months IS NULL OR month(offense_date) IN sel_months, false) AS after_2,
    after_2 AND coalesce(sel_days IS NULL OR day(offense_date) IN sel_days, false) AS after_3,
    after_3 AND neighborhood IS NOT NULL
        AND (sel_neighborhoods IS NULL OR neighborhood IN sel_neighborhoods) AS after_4,
    after_4 AND offense_sub_category IS NOT NULL
        AND (sel_sub_categories IS NULL OR offense_sub_category IN sel_sub_categories) AS after_5,
    after_5 AND precinct IS NOT NULL
        AND (sel_precincts IS NULL OR precinct IN sel_precincts) AS after_6
FROM saved_views, incidents

SELECT clean_merged.* EXCLUDE (scenario), zone_id, cra_nam, neighbo
FROM clean_merged LEFT JOIN position_zones USING (longitude, latitude)
WHERE scenario = 'feed_only'

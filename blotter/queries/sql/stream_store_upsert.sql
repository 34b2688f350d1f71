SELECT * EXCLUDE (scenario, outcome) FROM merged_reports WHERE scenario = 'backfill'

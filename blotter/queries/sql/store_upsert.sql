SELECT * EXCLUDE (scenario, last_seq) FROM merged_reports WHERE scenario = 'backfill'

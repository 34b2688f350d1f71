SELECT * EXCLUDE (scenario) FROM clean_merged WHERE scenario = 'daily'

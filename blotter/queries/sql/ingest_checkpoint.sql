SELECT max(valid_time(offense_date))::DATE AS latest_day, (FROM resume_day) AS next_day
FROM raw_store

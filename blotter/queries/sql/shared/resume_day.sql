SELECT coalesce(max(valid_time(offense_date))::DATE + 1, DATE '2025-01-01') AS day FROM raw_store

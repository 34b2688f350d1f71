-- Stored rows come before all records.
SELECT * EXCLUDE (received_at), true AS is_record FROM feed_records WHERE report_number IS NOT NULL
UNION ALL BY NAME
SELECT *, false AS is_record FROM raw_store

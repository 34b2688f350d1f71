SELECT DISTINCT * EXCLUDE (arrival_seq, received_at, block_address, remarks) FROM feed_records

SELECT * EXCLUDE (block_address, remarks) FROM page_records SEMI JOIN walked_pages USING (page_id)

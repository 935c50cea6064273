SELECT source_file, landed_at AT TIME ZONE 'UTC' AS landed_at, corrupt_record FROM order_docs WHERE corrupt_record IS NOT NULL

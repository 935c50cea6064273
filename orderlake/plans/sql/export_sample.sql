SELECT id, status, create_time, source_file, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM order_docs
WHERE id IS NOT NULL
ORDER BY id, landed_at, source_file
LIMIT 100

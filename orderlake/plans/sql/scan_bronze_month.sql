SELECT source_file, id, status, create_time,
       CASE WHEN purchase_units IS NOT NULL THEN CAST(len(purchase_units) AS INTEGER) END AS unit_count,
       corrupt_record IS NOT NULL AS corrupt
FROM order_docs
WHERE contains(source_file, '/year=2025/month=06/')

WITH {silver}
SELECT 'bronze_read' AS stage, CAST((SELECT count(*) FROM order_docs) AS BIGINT) AS rows
UNION ALL SELECT 'silver_written', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_read', CAST(count(*) AS BIGINT) FROM silver

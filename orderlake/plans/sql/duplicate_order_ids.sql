WITH {silver}
SELECT order_id, CAST(count(*) AS BIGINT) AS silver_rows, CAST(count(DISTINCT order_status) AS BIGINT) AS statuses
FROM silver
GROUP BY order_id
HAVING count(*) > 1

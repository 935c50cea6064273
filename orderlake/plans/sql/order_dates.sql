WITH {silver}
SELECT order_id, created_at, order_date FROM silver

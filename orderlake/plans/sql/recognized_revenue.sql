WITH {silver}
SELECT order_id, order_status, total_amount, revenue FROM silver

WITH {silver}
SELECT order_id, order_status, created_at, product_category, payment_method, currency, total_amount, revenue, is_refunded
FROM silver

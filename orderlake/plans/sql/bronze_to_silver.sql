WITH {silver}
SELECT order_id, order_status, intent, created_at, updated_at, product_name, product_category, quantity,
       payment_method, currency, total_amount, unit_price, payer_name, payer_email, payer_id, country_code,
       is_completed, is_refunded, revenue
FROM silver

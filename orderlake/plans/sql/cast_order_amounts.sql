WITH {silver}
SELECT order_id, unit_index, amount_text, total_amount, unit_price_text, unit_price
FROM units

WITH {silver}
SELECT source_file, order_id, unit_index, amount_text,
       CASE WHEN order_id IS NULL THEN 'missing_id' ELSE 'bad_amount' END AS reason
FROM units
WHERE order_id IS NULL OR total_amount IS NULL

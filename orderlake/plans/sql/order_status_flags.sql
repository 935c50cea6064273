SELECT id, status, coalesce(status = 'COMPLETED', false) AS is_completed, coalesce(status = 'REFUNDED', false) AS is_refunded
FROM order_docs

SELECT id AS order_id, CAST(unit_index AS INTEGER) AS unit_index, u.description AS description, u.category AS category,
       u.quantity AS quantity, u.payment_method AS payment_method, u.amount.currency_code AS currency_code,
       u.amount."value" AS amount_value
FROM (SELECT d.*, UNNEST(d.purchase_units) AS u, UNNEST(range(len(d.purchase_units))) AS unit_index FROM order_docs d)

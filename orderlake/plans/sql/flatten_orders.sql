SELECT id AS order_id, status AS order_status, intent, create_time, update_time,
       u.description AS product_name, u.category AS product_category, u.quantity AS quantity,
       u.payment_method AS payment_method, u.amount.currency_code AS currency,
       u.amount."value" AS amount_text, u.amount.breakdown.item_total."value" AS unit_price_text,
       payer."name".given_name AS given_name, payer."name".surname AS surname,
       payer.email_address AS payer_email, payer.payer_id AS payer_id, payer.address.country_code AS country_code
FROM (SELECT d.*, UNNEST(d.purchase_units) AS u FROM order_docs d)

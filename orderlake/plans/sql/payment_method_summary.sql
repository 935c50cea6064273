WITH {silver},
tx AS (
SELECT
    order_id AS transaction_id,
    min(order_date) AS transaction_date,
    try_cast(sum(total_amount) AS DECIMAL(18, 2)) AS amount,
    min(currency) AS currency_code,
    min(order_status) AS transaction_status,
    min(payment_method) AS payment_method,
    min(payer_email) AS payer_email,
    CAST(NULL AS VARCHAR) AS merchant_name
FROM silver
GROUP BY order_id
)
SELECT payment_method, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount
FROM tx
GROUP BY payment_method

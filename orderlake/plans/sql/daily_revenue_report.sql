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
SELECT
    transaction_date AS report_date,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total_revenue,
    CAST(sum(CASE WHEN transaction_status = 'REFUNDED' THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS total_refunds,
    CAST(sum(CASE WHEN transaction_status = 'COMPLETED' THEN amount ELSE 0 END) AS DECIMAL(18, 2)) AS net_revenue
FROM tx
GROUP BY transaction_date

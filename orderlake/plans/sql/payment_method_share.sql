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
),
pm AS (
    SELECT payment_method, CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount
    FROM tx GROUP BY payment_method
),
t AS (SELECT *, CAST(sum(total_amount) OVER () * 100 AS HUGEINT) AS w, CAST(total_amount * 100 AS HUGEINT) AS p FROM pm)
SELECT
    payment_method,
    total_amount,
    CASE WHEN w <> 0 THEN CAST(sign(p) * sign(w) * ((20000 * abs(p) + abs(w)) // (2 * abs(w))) AS DOUBLE) / 100 END AS share_pct
FROM t

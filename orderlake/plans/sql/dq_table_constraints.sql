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
rep AS (SELECT transaction_date AS report_date FROM tx GROUP BY transaction_date),
pm AS (SELECT payment_method FROM tx GROUP BY payment_method),
t AS (
    SELECT
        count(*) FILTER (WHERE transaction_id IS NULL) + count(transaction_id) - count(DISTINCT transaction_id) AS pk,
        count(*) FILTER (WHERE transaction_date IS NULL) AS nn_date,
        count(*) FILTER (WHERE amount IS NULL) AS nn_amount,
        count(*) FILTER (WHERE length(transaction_id) > 50) AS l_id,
        count(*) FILTER (WHERE length(currency_code) > 10) AS l_cur,
        count(*) FILTER (WHERE length(transaction_status) > 50) AS l_status,
        count(*) FILTER (WHERE length(payment_method) > 50) AS l_method,
        count(*) FILTER (WHERE length(payer_email) > 255) AS l_email,
        count(*) FILTER (WHERE length(merchant_name) > 255) AS l_merchant
    FROM tx
)
SELECT 'transactions_gold' AS table_name, c AS constraint_name, CAST(v AS BIGINT) AS violations
FROM t, (VALUES ('pk_transaction_id'), ('not_null_transaction_date'), ('not_null_amount'), ('len_transaction_id_50'),
                ('len_currency_code_10'), ('len_transaction_status_50'), ('len_payment_method_50'),
                ('len_payer_email_255'), ('len_merchant_name_255')) names(c),
     LATERAL (SELECT CASE c WHEN 'pk_transaction_id' THEN pk WHEN 'not_null_transaction_date' THEN nn_date
                            WHEN 'not_null_amount' THEN nn_amount WHEN 'len_transaction_id_50' THEN l_id
                            WHEN 'len_currency_code_10' THEN l_cur WHEN 'len_transaction_status_50' THEN l_status
                            WHEN 'len_payment_method_50' THEN l_method WHEN 'len_payer_email_255' THEN l_email
                            ELSE l_merchant END AS v)
UNION ALL
SELECT 'daily_revenue_report', 'pk_report_date',
       CAST(count(*) FILTER (WHERE report_date IS NULL) + count(report_date) - count(DISTINCT report_date) AS BIGINT) FROM rep
UNION ALL
SELECT 'payment_method_summary', 'pk_payment_method',
       CAST(count(*) FILTER (WHERE payment_method IS NULL) + count(payment_method) - count(DISTINCT payment_method) AS BIGINT) FROM pm
UNION ALL
SELECT 'payment_method_summary', 'len_payment_method_50', count(*) FILTER (WHERE length(payment_method) > 50) FROM pm

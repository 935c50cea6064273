WITH {silver},
stacked AS (
    SELECT 'daily_revenue' AS gold_table, CAST(order_date AS VARCHAR) AS group_key, total_amount, revenue, is_refunded FROM silver
    UNION ALL SELECT 'category_summary', product_category, total_amount, revenue, is_refunded FROM silver
    UNION ALL SELECT 'payment_summary', payment_method, total_amount, revenue, is_refunded FROM silver
    UNION ALL SELECT 'country_summary', country_code, total_amount, revenue, is_refunded FROM silver
),
agg AS (
    SELECT gold_table, group_key, count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net,
           count(*) FILTER (WHERE is_refunded) AS refunds
    FROM stacked GROUP BY gold_table, group_key
)
, gold AS (
SELECT
    gold_table,
    group_key,
    CAST(n AS BIGINT) AS total_orders,
    CAST(CASE WHEN gold_table = 'daily_revenue' THEN gross ELSE net END AS DOUBLE) AS total_revenue,
    CASE WHEN gold_table = 'daily_revenue' THEN CAST(net AS DOUBLE) END AS net_revenue,
    CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
    CASE WHEN gold_table = 'daily_revenue' THEN CAST(refunds AS BIGINT) END AS total_refunds,
    CASE WHEN gold_table = 'category_summary' THEN CAST((20000 * refunds + n) // (2 * n) AS DOUBLE) / 100 END AS refund_rate_pct
FROM agg
),
per AS (
    SELECT gold_table, sum(n) AS total_orders, sum(net) AS net FROM agg GROUP BY gold_table
)
SELECT gold_table, CAST(total_orders AS BIGINT) AS total_orders, CAST(net AS DOUBLE) AS net_revenue,
       total_orders = max(CASE WHEN gold_table = 'daily_revenue' THEN total_orders END) OVER ()
       AND net = max(CASE WHEN gold_table = 'daily_revenue' THEN net END) OVER () AS matches
FROM per

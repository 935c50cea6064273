WITH {silver},
agg AS (
    SELECT product_category, count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net,
           count(*) FILTER (WHERE is_refunded) AS refunds
    FROM silver GROUP BY product_category
)
SELECT
    product_category,
    CAST(n AS BIGINT) AS total_orders,
    CAST(net AS DOUBLE) AS total_revenue,
    CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
    CAST((20000 * refunds + n) // (2 * n) AS DOUBLE) / 100 AS refund_rate_pct
FROM agg

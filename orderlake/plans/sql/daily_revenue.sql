WITH {silver},
agg AS (
    SELECT order_date, count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net,
           count(*) FILTER (WHERE is_refunded) AS refunds
    FROM silver GROUP BY order_date
)
SELECT
    order_date,
    CAST(n AS BIGINT) AS total_orders,
    CAST(gross AS DOUBLE) AS total_revenue,
    CAST(net AS DOUBLE) AS net_revenue,
    CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
    CAST(refunds AS BIGINT) AS total_refunds
FROM agg

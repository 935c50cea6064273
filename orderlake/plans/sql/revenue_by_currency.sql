WITH {silver},
agg AS (
    SELECT currency, count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net
    FROM silver GROUP BY currency
)
SELECT
    currency,
    CAST(n AS BIGINT) AS total_orders,
    CAST(gross AS DOUBLE) AS total_revenue,
    CAST(net AS DOUBLE) AS net_revenue,
    CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value
FROM agg

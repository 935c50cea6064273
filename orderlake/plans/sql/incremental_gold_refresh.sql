WITH {silver},
touched AS (SELECT DISTINCT order_date FROM silver WHERE landed_at > TIMESTAMPTZ '2025-10-01 00:00:00+00'),
agg AS (
    SELECT s.order_date, count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net,
           count(*) FILTER (WHERE is_refunded) AS refunds
    FROM silver s WHERE s.order_date IN (SELECT order_date FROM touched WHERE order_date IS NOT NULL)
       OR (s.order_date IS NULL AND EXISTS (SELECT 1 FROM touched WHERE order_date IS NULL))
    GROUP BY s.order_date
)
SELECT
    order_date,
    CAST(n AS BIGINT) AS total_orders,
    CAST(gross AS DOUBLE) AS total_revenue,
    CAST(net AS DOUBLE) AS net_revenue,
    CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value,
    CAST(refunds AS BIGINT) AS total_refunds
FROM agg

WITH {silver},
agg AS (SELECT count(*) AS n, sum(total_amount) AS gross, sum(revenue) AS net FROM silver)
SELECT
    CAST(net AS DOUBLE) AS total_revenue,
    CAST(n AS BIGINT) AS total_orders,
    CASE WHEN n > 0 THEN CAST(sign(CAST(gross * 100 AS HUGEINT)) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_order_value
FROM agg

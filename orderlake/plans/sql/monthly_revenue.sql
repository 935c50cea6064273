WITH {silver}
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS total_orders,
    CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
    CAST(sum(revenue) AS DOUBLE) AS net_revenue,
    CAST(count(*) FILTER (WHERE is_refunded) AS BIGINT) AS total_refunds
FROM silver
GROUP BY 1

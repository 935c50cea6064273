WITH {silver}
SELECT
    order_date,
    product_category,
    CAST(count(*) AS BIGINT) AS total_orders,
    CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
    CAST(sum(revenue) AS DOUBLE) AS net_revenue
FROM silver
GROUP BY order_date, product_category

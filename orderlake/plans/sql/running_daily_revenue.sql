WITH {silver},
agg AS (SELECT order_date, sum(revenue) AS net FROM silver WHERE order_date IS NOT NULL GROUP BY order_date),
w AS (
    SELECT order_date, net,
           sum(net) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           CAST(sum(net) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS wk
    FROM agg
)
SELECT order_date, CAST(net AS DOUBLE) AS net_revenue, CAST(cum AS DOUBLE) AS cumulative_net,
       CAST(sign(wk) * ((2 * abs(wk) + 7) // 14) AS DOUBLE) / 100 AS avg_7d_net
FROM w

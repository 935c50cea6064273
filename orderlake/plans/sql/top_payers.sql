WITH {silver},
agg AS (
    SELECT payer_id, count(DISTINCT order_id) AS orders, count(*) AS silver_rows, sum(total_amount) AS total
    FROM silver WHERE payer_id IS NOT NULL GROUP BY payer_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY orders DESC, payer_id ASC) AS position FROM agg)
SELECT payer_id, CAST(orders AS BIGINT) AS orders, CAST(silver_rows AS BIGINT) AS silver_rows,
       try_cast(total AS DECIMAL(18, 2)) AS total_amount, CAST(position AS INTEGER) AS position
FROM ranked WHERE position <= 10

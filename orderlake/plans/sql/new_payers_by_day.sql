WITH {silver},
pairs AS (SELECT DISTINCT payer_id, order_date FROM silver WHERE payer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT payer_id, min(order_date) AS first_day FROM pairs GROUP BY payer_id)
SELECT p.order_date, CAST(count(*) AS BIGINT) AS payers,
       CAST(count(*) FILTER (WHERE f.first_day = p.order_date) AS BIGINT) AS new_payers
FROM pairs p JOIN firsts f USING (payer_id)
GROUP BY p.order_date

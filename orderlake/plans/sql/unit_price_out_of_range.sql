WITH {silver}
SELECT c.product_name,
       CAST(count(s.unit_price) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE s.unit_price < c.min_price) AS BIGINT) AS below_min,
       CAST(count(*) FILTER (WHERE s.unit_price > c.max_price) AS BIGINT) AS above_max
FROM product_catalog c LEFT JOIN silver s ON s.product_name = c.product_name AND s.unit_price IS NOT NULL
GROUP BY c.product_name

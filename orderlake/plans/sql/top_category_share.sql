WITH {silver},
agg AS (SELECT product_category, sum(revenue) AS net FROM silver GROUP BY product_category),
t AS (
    SELECT *, CAST(sum(net) OVER () * 100 AS HUGEINT) AS w, CAST(net * 100 AS HUGEINT) AS p,
           row_number() OVER (ORDER BY net DESC, product_category ASC NULLS FIRST) AS rk
    FROM agg
)
SELECT
    product_category,
    CAST(net AS DOUBLE) AS total_revenue,
    CASE WHEN w <> 0 THEN CAST(sign(p) * sign(w) * ((20000 * abs(p) + abs(w)) // (2 * abs(w))) AS DOUBLE) / 100 END AS share_pct
FROM t
WHERE rk = 1

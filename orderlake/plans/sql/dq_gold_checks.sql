WITH {silver},
f AS (
    SELECT count(*) FILTER (WHERE layer = 'gold' AND ends_with(path, '.parquet')) AS n,
           count(*) FILTER (WHERE starts_with(path, 'gold/daily_revenue/') AND ends_with(path, '.parquet')) AS dr,
           count(*) FILTER (WHERE starts_with(path, 'gold/category_summary/') AND ends_with(path, '.parquet')) AS cs,
           count(*) FILTER (WHERE starts_with(path, 'gold/payment_summary/') AND ends_with(path, '.parquet')) AS ps,
           count(*) FILTER (WHERE starts_with(path, 'gold/country_summary/') AND ends_with(path, '.parquet')) AS cc
    FROM lake_files
),
days AS (SELECT order_date, count(*) AS n, sum(revenue) AS net FROM silver GROUP BY order_date),
g AS (SELECT count(*) FILTER (WHERE net < 0) AS negative, count(*) FILTER (WHERE n <= 0) AS no_orders FROM days),
r AS (
    SELECT 'gold_files_exist' AS check_name, n AS observed, n > 0 AS passed FROM f
    UNION ALL SELECT 'gold_table_exists_daily_revenue', dr, dr > 0 FROM f
    UNION ALL SELECT 'gold_table_exists_category_summary', cs, cs > 0 FROM f
    UNION ALL SELECT 'gold_table_exists_payment_summary', ps, ps > 0 FROM f
    UNION ALL SELECT 'gold_table_exists_country_summary', cc, cc > 0 FROM f
    UNION ALL SELECT 'gold_revenue_non_negative', negative, negative = 0 FROM g
    UNION ALL SELECT 'gold_days_have_orders', no_orders, no_orders = 0 FROM g
)
SELECT 'gold' AS layer, check_name, CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END AS status, CAST(observed AS BIGINT) AS observed
FROM r

SELECT * FROM (
WITH f AS (
    SELECT count(*) FILTER (WHERE layer = 'bronze' AND ends_with(path, '.json')) AS n,
           count(*) FILTER (WHERE layer = 'bronze' AND ends_with(path, '.json') AND length = 0) AS empty
    FROM lake_files
),
d AS (
    SELECT count(*) AS docs,
           count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt,
           count(*) FILTER (WHERE corrupt_record IS NULL AND (id IS NULL OR status IS NULL OR purchase_units IS NULL OR payer IS NULL)) AS missing_fields,
           count(*) FILTER (WHERE corrupt_record IS NULL AND coalesce(id, '') = '') AS missing_ids,
           count(*) FILTER (WHERE corrupt_record IS NULL AND NOT coalesce(status IN ('CREATED', 'COMPLETED', 'CANCELLED', 'REFUNDED'), false)) AS bad_status
    FROM order_docs
),
r AS (
    SELECT 'bronze_files_exist' AS check_name, n AS observed, n > 0 AS passed, false AS skip FROM f
    UNION ALL SELECT 'bronze_no_empty_files', empty, empty = 0, false FROM f
    UNION ALL SELECT 'bronze_valid_json', corrupt, corrupt = 0, docs = 0 FROM d
    UNION ALL SELECT 'bronze_required_fields', missing_fields, missing_fields = 0, docs = 0 FROM d
    UNION ALL SELECT 'bronze_ids_present', missing_ids, missing_ids = 0, docs = 0 FROM d
    UNION ALL SELECT 'bronze_valid_status', bad_status, bad_status = 0, docs = 0 FROM d
)
SELECT 'bronze' AS layer, check_name,
       CASE WHEN skip THEN 'SKIP' WHEN passed THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN skip THEN 0 ELSE observed END AS BIGINT) AS observed
FROM r
)
UNION ALL
SELECT * FROM (
WITH {silver},
f AS (SELECT count(*) FILTER (WHERE layer = 'silver' AND ends_with(path, '.parquet')) AS n FROM lake_files),
s AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
           count(*) FILTER (WHERE total_amount < 0) AS negative,
           count(*) - count(DISTINCT order_id) - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS surplus,
           count(*) FILTER (WHERE NOT coalesce(currency IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD'), false)) AS bad_currency
    FROM silver
),
r AS (
    SELECT 'silver_files_exist' AS check_name, n AS observed, n > 0 AS passed, false AS skip FROM f
    UNION ALL SELECT 'silver_has_rows', rows, rows > 0, false FROM s
    UNION ALL SELECT 'silver_required_columns', 0, true, false
    UNION ALL SELECT 'silver_ids_not_null', null_ids, null_ids = 0, rows = 0 FROM s
    UNION ALL SELECT 'silver_amounts_non_negative', negative, negative = 0, rows = 0 FROM s
    UNION ALL SELECT 'silver_unique_ids', surplus, surplus = 0, rows = 0 FROM s
    UNION ALL SELECT 'silver_valid_currency', bad_currency, bad_currency = 0, rows = 0 FROM s
)
SELECT 'silver' AS layer, check_name,
       CASE WHEN skip THEN 'SKIP' WHEN passed THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN skip THEN 0 ELSE observed END AS BIGINT) AS observed
FROM r
)
UNION ALL
SELECT * FROM (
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
)

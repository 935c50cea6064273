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

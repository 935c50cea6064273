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

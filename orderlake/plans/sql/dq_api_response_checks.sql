WITH ok AS (
    SELECT body,
           coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object
    FROM api_responses WHERE http_status = 200
),
flags AS (
    SELECT is_object,
           is_object AND NOT (list_contains(json_keys(body), 'id') AND list_contains(json_keys(body), 'status') AND list_contains(json_keys(body), 'purchase_units')) AS missing_keys,
           is_object AND list_contains(json_keys(body), 'purchase_units')
               AND NOT coalesce(json_type(json_extract(body, '$.purchase_units')) = 'ARRAY' AND json_array_length(json_extract(body, '$.purchase_units')) > 0, false) AS bad_units
    FROM ok
),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT is_object) AS not_object,
           count(*) FILTER (WHERE missing_keys) AS missing_keys,
           count(*) FILTER (WHERE bad_units) AS bad_units
    FROM flags
),
r AS (
    SELECT 'api_valid_json' AS check_name, not_object AS observed, n AS n FROM c
    UNION ALL SELECT 'api_required_keys', missing_keys, n FROM c
    UNION ALL SELECT 'api_purchase_units_usable', bad_units, n FROM c
)
SELECT 'api' AS layer, check_name,
       CASE WHEN n = 0 THEN 'SKIP' WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN n = 0 THEN 0 ELSE observed END AS BIGINT) AS observed
FROM r

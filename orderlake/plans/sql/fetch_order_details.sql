WITH requested AS (SELECT DISTINCT order_id AS requested_id FROM order_manifest),
latest AS (
    SELECT order_id, fetched_at, http_status, body, error
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body DESC NULLS LAST, http_status DESC NULLS LAST, error DESC NULLS LAST) AS rk
          FROM api_responses)
    WHERE rk = 1
),
j AS (
    SELECT r.requested_id, l.fetched_at, l.http_status, l.body, l.error,
           coalesce(json_valid(l.body) AND json_type(l.body) = 'OBJECT', false) AS is_object
    FROM requested r LEFT JOIN latest l ON l.order_id = r.requested_id
),
k AS (
    SELECT *,
           http_status = 200 AND is_object AND (
               NOT list_contains(json_keys(body), 'purchase_units')
               OR coalesce(json_type(json_extract(body, '$.purchase_units')) = 'ARRAY'
                           AND json_array_length(json_extract(body, '$.purchase_units')) > 0, false)
           ) AS ok
    FROM j
)
SELECT
    requested_id,
    CASE WHEN ok THEN json_extract_string(body, '$.id') END AS order_id,
    CASE WHEN ok THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN ok THEN json_extract_string(body, '$.purchase_units[0].amount.currency_code') END AS currency,
    CASE WHEN ok THEN json_extract_string(body, '$.purchase_units[0].amount.value') END AS amount,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$.purchase_units[0].description'), 'N/A') END AS description,
    CASE WHEN ok THEN json_extract_string(body, '$.create_time') END AS created_at,
    CASE WHEN ok THEN json_extract_string(body, '$.update_time') END AS updated_at,
    CASE WHEN ok THEN body END AS raw,
    CASE
        WHEN coalesce(ok, false) THEN NULL
        WHEN fetched_at IS NULL THEN 'no fetch attempt'
        WHEN http_status IS NULL THEN 'no response: ' || coalesce(error, 'unknown')
        WHEN http_status <> 200 THEN 'http ' || CAST(http_status AS VARCHAR)
        WHEN NOT is_object THEN 'body is not a JSON object'
        ELSE 'purchase_units is null or empty'
    END AS error
FROM k

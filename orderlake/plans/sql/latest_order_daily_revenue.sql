WITH docs AS (
    SELECT id AS order_id, status AS order_status, source_file, landed_at AT TIME ZONE 'UTC' AS landed_at,
        CASE
            WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(create_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(create_time || 'T00:00:00Z' AS TIMESTAMPTZ)
        END AT TIME ZONE 'UTC' AS created_at,
        CASE
            WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(update_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(update_time || 'T00:00:00Z' AS TIMESTAMPTZ)
        END AT TIME ZONE 'UTC' AS updated_at,
        CAST(coalesce(len(purchase_units), 0) AS INTEGER) AS unit_count,
        try_cast(list_sum(list_filter(list_transform(purchase_units,
            lambda u: try_cast(nullif(regexp_extract(u.amount."value", '^\s*([+-]?\d+(\.\d+)?)\s*$', 1), '') AS DECIMAL(18, 2))),
            lambda a: a IS NOT NULL)) AS DECIMAL(18, 2)) AS gross_amount
    FROM order_docs
    WHERE id IS NOT NULL AND id <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST,
        order_status DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST,
        unit_count DESC NULLS LAST, gross_amount DESC NULLS LAST) AS rk
    FROM docs
),
latest AS (
    SELECT * FROM ranked WHERE rk = 1 AND gross_amount IS NOT NULL
)
SELECT CAST(created_at AS DATE) AS order_date,
       CAST(count(*) AS BIGINT) AS orders,
       try_cast(sum(gross_amount) AS DECIMAL(18, 2)) AS gross_amount,
       try_cast(sum(CASE WHEN order_status = 'COMPLETED' THEN gross_amount ELSE 0 END) AS DECIMAL(18, 2)) AS completed_amount,
       CAST(count(*) FILTER (WHERE order_status = 'REFUNDED') AS BIGINT) AS refunded_orders
FROM latest
GROUP BY 1

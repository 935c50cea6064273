units AS (
    SELECT
        id AS order_id,
        status AS order_status,
        intent,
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
        u.description AS product_name,
        u.category AS product_category,
        u.quantity AS quantity,
        u.payment_method AS payment_method,
        u.amount.currency_code AS currency,
        try_cast(nullif(regexp_extract(u.amount."value", '^\s*([+-]?\d+(\.\d+)?)\s*$', 1), '') AS DECIMAL(18, 2)) AS total_amount,
        try_cast(nullif(regexp_extract(u.amount.breakdown.item_total."value", '^\s*([+-]?\d+(\.\d+)?)\s*$', 1), '') AS DECIMAL(18, 2)) AS unit_price,
        concat_ws(' ', payer."name".given_name, payer."name".surname) AS payer_name,
        payer.email_address AS payer_email,
        payer.payer_id AS payer_id,
        payer.address.country_code AS country_code,
        coalesce(status = 'COMPLETED', false) AS is_completed,
        coalesce(status = 'REFUNDED', false) AS is_refunded,
        CAST(unit_index AS INTEGER) AS unit_index,
        u.amount."value" AS amount_text,
        u.amount.breakdown.item_total."value" AS unit_price_text,
        source_file,
        landed_at
    FROM (
        SELECT d.*, UNNEST(d.purchase_units) AS u, UNNEST(range(len(d.purchase_units))) AS unit_index
        FROM order_docs d
    )
),
silver AS (
    SELECT
        *,
        CASE WHEN is_completed THEN total_amount ELSE CAST(0 AS DECIMAL(18, 2)) END AS revenue,
        CAST(created_at AS DATE) AS order_date
    FROM units
    WHERE order_id IS NOT NULL AND total_amount IS NOT NULL
)

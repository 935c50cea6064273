SELECT
    id,
    create_time,
    CASE
        WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(create_time AS TIMESTAMPTZ)
        WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(create_time || 'T00:00:00Z' AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS created_at,
    update_time,
    CASE
        WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(update_time AS TIMESTAMPTZ)
        WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(update_time || 'T00:00:00Z' AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS updated_at
FROM order_docs

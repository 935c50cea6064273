WITH versions AS (
    SELECT DISTINCT id AS order_id, status, landed_at,
        CASE
            WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(update_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(update_time, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(update_time || 'T00:00:00Z' AS TIMESTAMPTZ)
        END AT TIME ZONE 'UTC' AS updated_at
    FROM order_docs
    WHERE id IS NOT NULL AND id <> '' AND status IS NOT NULL
),
paired AS (
    SELECT order_id,
           lag(status) OVER (PARTITION BY order_id ORDER BY updated_at ASC NULLS FIRST, landed_at ASC NULLS FIRST, status ASC NULLS FIRST) AS from_status,
           status AS to_status, updated_at AS changed_at
    FROM versions
)
SELECT * FROM paired WHERE from_status IS NOT NULL AND from_status <> to_status

WITH {silver},
docs AS (
    SELECT landed_at AT TIME ZONE 'UTC' AS landed,
        CASE
            WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(create_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(create_time || 'T00:00:00Z' AS TIMESTAMPTZ)
        END AT TIME ZONE 'UTC' AS created
    FROM order_docs
)
SELECT CAST(landed AS DATE) AS landing_date,
       CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE epoch_us(landed) - epoch_us(created) > 86400000000) AS BIGINT) AS late_documents,
       max(epoch_us(landed) - epoch_us(created)) / 3600000000.0 AS max_delay_hours
FROM docs
WHERE created IS NOT NULL
GROUP BY 1

SELECT CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS documents
FROM order_docs
WHERE corrupt_record IS NULL
GROUP BY 1, 2

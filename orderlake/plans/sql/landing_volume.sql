WITH per_file AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, source_file,
           count(*) AS documents, count(corrupt_record) AS corrupt
    FROM order_docs GROUP BY 1, 2
)
SELECT p.landing_date, CAST(count(*) AS BIGINT) AS files, CAST(sum(p.documents) AS BIGINT) AS documents,
       CAST(sum(p.corrupt) AS BIGINT) AS corrupt, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS bytes
FROM per_file p LEFT JOIN lake_files f ON f.path = p.source_file
GROUP BY p.landing_date

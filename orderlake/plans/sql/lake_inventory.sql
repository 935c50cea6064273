SELECT
    layer,
    lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS suffix,
    CAST(count(*) AS BIGINT) AS files,
    CAST(count(*) FILTER (WHERE length = 0) AS BIGINT) AS empty_files,
    CAST(sum(length) AS BIGINT) AS total_bytes
FROM lake_files
GROUP BY 1, 2

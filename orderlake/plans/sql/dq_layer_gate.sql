WITH layers(layer, suffix) AS (VALUES ('bronze', '.json'), ('silver', '.parquet'), ('gold', '.parquet'))
SELECT l.layer, CAST(count(f.path) AS BIGINT) AS files, count(f.path) > 0 AS passed
FROM layers l LEFT JOIN lake_files f ON f.layer = l.layer AND ends_with(f.path, l.suffix)
GROUP BY l.layer

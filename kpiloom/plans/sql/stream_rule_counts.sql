-- Running totals of the two measurement rules; a table held in one file streams as one micro-batch (DuckDB dialect).
SELECT rule, action, passed, failed, CAST(1 AS BIGINT) AS batches
FROM {{quality_report}}
WHERE rule IN ('measurement_id_not_null', 'measurement_date_not_null')

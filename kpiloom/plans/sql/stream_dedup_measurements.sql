-- First delivery of each measurement id; among rows of the earliest stamp the smallest values win (DuckDB dialect).
SELECT measurement_id, entity_id, indicator_id, measurement_date, actual_value, _ingest_ts, _source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY _ingest_ts, measurement_id, entity_id NULLS LAST,
    indicator_id NULLS LAST, measurement_date NULLS LAST, actual_value NULLS LAST, _ingest_ts, _source_file NULLS LAST) AS rn
  FROM performance_measurements WHERE measurement_id IS NOT NULL
) WHERE rn = 1

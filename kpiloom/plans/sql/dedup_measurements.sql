-- Latest delivery of each measurement id, cleaned, with its delivery count (DuckDB dialect).
WITH c AS (
  SELECT m.*, r._ingest_ts, r._source_file
  FROM (SELECT *, row_number() OVER () AS rid FROM performance_measurements WHERE measurement_id IS NOT NULL) r
  JOIN (SELECT *, row_number() OVER () AS rid FROM {{clean_measurements}}) m ON m.rid = r.rid
)
SELECT measurement_id, indicator_id, entity_id, measurement_date, actual_value, target_value, status,
       variance_pct_calc, on_target_flag, _ingest_ts, _source_file, deliveries
FROM (
  SELECT *, count(*) OVER (PARTITION BY measurement_id) AS deliveries,
         row_number() OVER (PARTITION BY measurement_id ORDER BY _ingest_ts DESC, _source_file DESC NULLS LAST,
           indicator_id DESC NULLS LAST, entity_id DESC NULLS LAST, measurement_date DESC NULLS LAST,
           actual_value DESC NULLS LAST, target_value DESC NULLS LAST, status DESC NULLS LAST,
           variance_pct_calc DESC NULLS LAST, on_target_flag DESC NULLS LAST) AS rn
  FROM c
) WHERE rn = 1

-- Measurement ids delivered more than once: copies and changed versions (DuckDB dialect).
WITH m AS (SELECT * FROM performance_measurements WHERE measurement_id IS NOT NULL),
versions AS (
  SELECT measurement_id, count(*) AS versions FROM (
    SELECT DISTINCT measurement_id, indicator_id, entity_id, measurement_date, measurement_period, actual_value,
           target_value, baseline_value, variance_percentage, status, performance_level, trend, data_source,
           verified_date, verified_by, notes, confidence_level FROM m)
  GROUP BY measurement_id
), whole AS (
  SELECT measurement_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM m) GROUP BY measurement_id
)
SELECT m.measurement_id, count(*) AS deliveries, count(DISTINCT m._source_file) AS files, any_value(v.versions) AS versions,
       count(*) - any_value(w.distinct_rows) AS exact_copies, min(m._ingest_ts) AS first_ingest_ts, max(m._ingest_ts) AS last_ingest_ts
FROM m JOIN versions v USING (measurement_id) JOIN whole w USING (measurement_id)
GROUP BY m.measurement_id
HAVING count(*) > 1

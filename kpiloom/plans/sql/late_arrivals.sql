-- Measurements delivered more than 90 days after their date, per entity and arrival month (DuckDB dialect).
WITH m AS (
  SELECT CAST(entity_id AS VARCHAR) AS entity_id, measurement_date, CAST(timezone('UTC', _ingest_ts) AS DATE) AS arrived,
         CAST(date_diff('day', measurement_date, CAST(timezone('UTC', _ingest_ts) AS DATE)) AS INTEGER) AS lag_days
  FROM performance_measurements
  WHERE measurement_id IS NOT NULL AND measurement_date IS NOT NULL
)
SELECT entity_id, strftime(arrived, '%Y-%m') AS arrival_month, count(*) AS late_rows, max(lag_days) AS max_lag_days,
       min(measurement_date) AS oldest_date
FROM m WHERE lag_days > 90
GROUP BY entity_id, strftime(arrived, '%Y-%m')

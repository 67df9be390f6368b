-- Clean measurements (DuckDB dialect): strict decimal parsing, calendar columns, variance and flag.
SELECT *,
  CAST(year(measurement_date) AS INTEGER) AS year,
  CAST(month(measurement_date) AS INTEGER) AS month,
  strftime(measurement_date, '%Y-%m') AS yyyymm,
  CASE WHEN actual_value IS NOT NULL AND target_value IS NOT NULL AND target_value <> 0
       THEN (actual_value - target_value) / target_value * 100 ELSE variance_percentage END AS variance_pct_calc,
  actual_value >= target_value AS on_target_flag
FROM (
  SELECT
    CAST(measurement_id AS VARCHAR) AS measurement_id,
    CAST(indicator_id AS VARCHAR) AS indicator_id,
    CAST(entity_id AS VARCHAR) AS entity_id,
    measurement_date,
    trim(measurement_period, ' ') AS measurement_period,
    CAST(NULLIF(regexp_extract(actual_value, '^[\s\p{Z}\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\p{Z}\x{85}]*$', 1), '') AS DOUBLE) AS actual_value,
    CAST(target_value AS DOUBLE) AS target_value,
    CAST(baseline_value AS DOUBLE) AS baseline_value,
    CAST(variance_percentage AS DOUBLE) AS variance_percentage,
    trim(status, ' ') AS status,
    trim(performance_level, ' ') AS performance_level,
    trim(trend, ' ') AS trend,
    trim(data_source, ' ') AS data_source,
    verified_date,
    trim(verified_by, ' ') AS verified_by,
    trim(notes, ' ') AS notes
  FROM performance_measurements
  WHERE measurement_id IS NOT NULL
)

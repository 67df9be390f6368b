-- Clean indicator versions (DuckDB dialect).
SELECT
  CAST(indicator_id AS VARCHAR) AS indicator_id,
  trim(indicator_code, ' ') AS indicator_code,
  trim(indicator_name_en, ' ') AS indicator_name_en,
  trim(category, ' ') AS indicator_category,
  trim(subcategory, ' ') AS indicator_subcategory,
  trim(unit, ' ') AS unit,
  trim(measurement_frequency, ' ') AS measurement_frequency,
  CAST(target_value_2024 AS DOUBLE) AS target_value_2024,
  CAST(baseline_value_2023 AS DOUBLE) AS baseline_value_2023,
  trim(status, ' ') AS indicator_status,
  CAST(entity_id AS VARCHAR) AS owner_entity_id,
  trim(vision_2030_program, ' ') AS vision_2030_program,
  _ingest_ts AS _ingest_timestamp
FROM performance_indicators
WHERE indicator_id IS NOT NULL

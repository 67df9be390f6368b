-- Indicator dimension (DuckDB dialect).
SELECT indicator_id, indicator_code, indicator_name_en, indicator_category, indicator_subcategory, unit,
       measurement_frequency, target_value_2024, baseline_value_2023, indicator_status, owner_entity_id, vision_2030_program
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY indicator_id
    ORDER BY _ingest_timestamp DESC NULLS LAST, indicator_code DESC NULLS LAST, indicator_name_en DESC NULLS LAST,
             indicator_category DESC NULLS LAST, indicator_subcategory DESC NULLS LAST, unit DESC NULLS LAST,
             measurement_frequency DESC NULLS LAST, target_value_2024 DESC NULLS LAST, baseline_value_2023 DESC NULLS LAST,
             indicator_status DESC NULLS LAST, owner_entity_id DESC NULLS LAST, vision_2030_program DESC NULLS LAST) AS rn
  FROM {{clean_indicators}}
)
WHERE rn = 1

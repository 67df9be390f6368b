-- Latest value per entity and indicator; among rows of the latest date the greatest values win (DuckDB dialect).
SELECT entity_id, indicator_id, measurement_date AS latest_date, actual_value, target_value, on_target_flag, measurements
FROM (
  SELECT *, count(*) OVER (PARTITION BY entity_id, indicator_id) AS measurements,
         row_number() OVER (PARTITION BY entity_id, indicator_id
                            ORDER BY measurement_date DESC, actual_value DESC NULLS LAST,
                                     target_value DESC NULLS LAST, on_target_flag DESC NULLS LAST) AS rn
  FROM {{clean_measurements}}
  WHERE entity_id IS NOT NULL AND indicator_id IS NOT NULL AND measurement_date IS NOT NULL
)
WHERE rn = 1

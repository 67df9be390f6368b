-- Measurements with the entity version in force at the end of their date (DuckDB dialect).
WITH h AS ({{dim_entities_history}}),
v AS (
  SELECT entity_id, valid_from, entity_name_en, sector, entity_status, region FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, valid_from ORDER BY entity_name_en DESC NULLS LAST,
      sector DESC NULLS LAST, entity_status DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM h
  ) WHERE rn = 1
),
m AS (SELECT *, timezone('UTC', CAST(measurement_date + INTERVAL 1 DAY AS TIMESTAMP)) AS cutoff FROM {{clean_measurements}}),
k AS (
  SELECT DISTINCT m.entity_id, m.measurement_date,
    coalesce((SELECT max(valid_from) FROM v WHERE v.entity_id = m.entity_id AND v.valid_from < m.cutoff),
             (SELECT min(valid_from) FROM v WHERE v.entity_id = m.entity_id)) AS version_ts
  FROM m WHERE m.entity_id IS NOT NULL AND m.measurement_date IS NOT NULL
)
SELECT m.measurement_id, m.entity_id, m.measurement_date, m.actual_value, m.on_target_flag, k.version_ts,
       v.entity_name_en, v.sector, v.entity_status, v.region
FROM m
LEFT JOIN k ON k.entity_id = m.entity_id AND k.measurement_date = m.measurement_date
LEFT JOIN v ON v.entity_id = k.entity_id AND v.valid_from = k.version_ts

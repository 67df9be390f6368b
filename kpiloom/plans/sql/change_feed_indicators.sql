-- Indicator dimension changes between 2024-07-01 and 2025-07-01 UTC (DuckDB dialect).
WITH s1 AS (
  WITH performance_indicators AS (SELECT * FROM performance_indicators WHERE _ingest_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
  SELECT * FROM {{dim_indicators}}
), s2 AS (
  WITH performance_indicators AS (SELECT * FROM performance_indicators WHERE _ingest_ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
  SELECT * FROM {{dim_indicators}}
), j AS (
  SELECT s1 AS o, s2 AS n, s1.indicator_id IS NULL AS ins, s2.indicator_id IS NULL AS del,
         (s1.indicator_code IS DISTINCT FROM s2.indicator_code OR s1.indicator_name_en IS DISTINCT FROM s2.indicator_name_en
          OR s1.indicator_category IS DISTINCT FROM s2.indicator_category
          OR s1.indicator_subcategory IS DISTINCT FROM s2.indicator_subcategory OR s1.unit IS DISTINCT FROM s2.unit
          OR s1.measurement_frequency IS DISTINCT FROM s2.measurement_frequency
          OR s1.target_value_2024 IS DISTINCT FROM s2.target_value_2024
          OR s1.baseline_value_2023 IS DISTINCT FROM s2.baseline_value_2023
          OR s1.indicator_status IS DISTINCT FROM s2.indicator_status OR s1.owner_entity_id IS DISTINCT FROM s2.owner_entity_id
          OR s1.vision_2030_program IS DISTINCT FROM s2.vision_2030_program) AS upd
  FROM s1 FULL JOIN s2 ON s1.indicator_id = s2.indicator_id
)
SELECT 'insert' AS change_type, n.* FROM j WHERE ins
UNION ALL SELECT 'delete', o.* FROM j WHERE del
UNION ALL SELECT 'update_preimage', o.* FROM j WHERE NOT ins AND NOT del AND upd
UNION ALL SELECT 'update_postimage', n.* FROM j WHERE NOT ins AND NOT del AND upd

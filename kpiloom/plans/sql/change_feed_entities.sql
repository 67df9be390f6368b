-- Entity dimension changes between 2024-07-01 and 2025-07-01 UTC (DuckDB dialect).
WITH s1 AS (
  WITH public_entities AS (SELECT * FROM public_entities WHERE _ingest_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
  SELECT * FROM {{dim_entities}}
), s2 AS (
  WITH public_entities AS (SELECT * FROM public_entities WHERE _ingest_ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
  SELECT * FROM {{dim_entities}}
), j AS (
  SELECT coalesce(s1.entity_id, s2.entity_id) AS k, s1 AS o, s2 AS n,
         s1.entity_id IS NULL AS ins, s2.entity_id IS NULL AS del,
         (s1.entity_name_en IS DISTINCT FROM s2.entity_name_en OR s1.sector IS DISTINCT FROM s2.sector
          OR s1.entity_category IS DISTINCT FROM s2.entity_category OR s1.establishment_date IS DISTINCT FROM s2.establishment_date
          OR s1.entity_status IS DISTINCT FROM s2.entity_status OR s1.region IS DISTINCT FROM s2.region
          OR s1.contact_email IS DISTINCT FROM s2.contact_email OR s1.contact_phone IS DISTINCT FROM s2.contact_phone) AS upd
  FROM s1 FULL JOIN s2 ON s1.entity_id = s2.entity_id
)
SELECT 'insert' AS change_type, n.* FROM j WHERE ins
UNION ALL SELECT 'delete', o.* FROM j WHERE del
UNION ALL SELECT 'update_preimage', o.* FROM j WHERE NOT ins AND NOT del AND upd
UNION ALL SELECT 'update_postimage', n.* FROM j WHERE NOT ins AND NOT del AND upd

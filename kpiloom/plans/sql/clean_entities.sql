-- Clean entity versions (DuckDB dialect): keys as text, U+0020 trim, rows without entity_id dropped.
SELECT
  CAST(entity_id AS VARCHAR) AS entity_id,
  trim(entity_name_en, ' ') AS entity_name_en,
  trim(sector, ' ') AS sector,
  trim(category, ' ') AS entity_category,
  establishment_date,
  trim(status, ' ') AS entity_status,
  trim(region, ' ') AS region,
  lower(trim(contact_email, ' ')) AS contact_email,
  CAST(contact_phone AS VARCHAR) AS contact_phone,
  _ingest_ts AS _ingest_timestamp
FROM public_entities
WHERE entity_id IS NOT NULL

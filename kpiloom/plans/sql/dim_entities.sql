-- Entity dimension (DuckDB dialect): newest version per key, ties broken by the other columns descending.
SELECT entity_id, entity_name_en, sector, entity_category, establishment_date, entity_status, region, contact_email, contact_phone
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY entity_id
    ORDER BY _ingest_timestamp DESC NULLS LAST, entity_name_en DESC NULLS LAST, sector DESC NULLS LAST,
             entity_category DESC NULLS LAST, establishment_date DESC NULLS LAST, entity_status DESC NULLS LAST,
             region DESC NULLS LAST, contact_email DESC NULLS LAST, contact_phone DESC NULLS LAST) AS rn
  FROM {{clean_entities}}
)
WHERE rn = 1

-- Entity versions with validity intervals (DuckDB dialect).
WITH v AS (SELECT DISTINCT * FROM {{clean_entities}}),
s AS (SELECT DISTINCT entity_id, _ingest_timestamp FROM v),
n AS (SELECT entity_id, _ingest_timestamp, lead(_ingest_timestamp) OVER (PARTITION BY entity_id ORDER BY _ingest_timestamp) AS valid_to FROM s)
SELECT v.entity_id, v.entity_name_en, v.sector, v.entity_category, v.establishment_date, v.entity_status, v.region,
       v.contact_email, v.contact_phone, v._ingest_timestamp AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM v JOIN n USING (entity_id, _ingest_timestamp)

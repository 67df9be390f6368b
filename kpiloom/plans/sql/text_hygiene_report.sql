-- Padded, blank and case-variant values of trimmed text columns in the clean tables (DuckDB dialect).
WITH v AS (
  SELECT 'clean_public_entities' AS table_name, c.column_name, c.value FROM {{clean_entities}} t,
    LATERAL (VALUES ('entity_name_en', t.entity_name_en), ('sector', t.sector), ('entity_category', t.entity_category),
                    ('entity_status', t.entity_status), ('region', t.region), ('contact_email', t.contact_email)) c(column_name, value)
  UNION ALL
  SELECT 'clean_performance_indicators', c.column_name, c.value FROM {{clean_indicators}} t,
    LATERAL (VALUES ('indicator_code', t.indicator_code), ('indicator_name_en', t.indicator_name_en),
                    ('indicator_category', t.indicator_category), ('indicator_subcategory', t.indicator_subcategory),
                    ('unit', t.unit), ('measurement_frequency', t.measurement_frequency),
                    ('indicator_status', t.indicator_status), ('vision_2030_program', t.vision_2030_program)) c(column_name, value)
  UNION ALL
  SELECT 'clean_performance_measurements', c.column_name, c.value FROM {{clean_measurements}} t,
    LATERAL (VALUES ('measurement_period', t.measurement_period), ('status', t.status),
                    ('performance_level', t.performance_level), ('trend', t.trend), ('data_source', t.data_source),
                    ('verified_by', t.verified_by), ('notes', t.notes)) c(column_name, value)
  UNION ALL
  SELECT 'clean_beneficiary_satisfaction', c.column_name, c.value FROM {{clean_surveys}} t,
    LATERAL (VALUES ('beneficiary_type', t.beneficiary_type), ('service_category', t.service_category),
                    ('additional_comments', t.additional_comments), ('response_channel', t.response_channel),
                    ('survey_type', t.survey_type)) c(column_name, value)
  UNION ALL
  SELECT 'clean_training_programs', c.column_name, c.value FROM {{clean_trainings}} t,
    LATERAL (VALUES ('training_name_en', t.training_name_en), ('training_type', t.training_type),
                    ('delivery_method', t.delivery_method), ('instructor_name', t.instructor_name),
                    ('trainer_organization', t.trainer_organization), ('training_category', t.training_category),
                    ('topic_area', t.topic_area), ('training_status', t.training_status), ('location', t.location)) c(column_name, value)
)
SELECT table_name, column_name, count(value) AS "values",
       count(*) FILTER (WHERE regexp_matches(value, '^[\s\p{Z}\x{85}]|[\s\p{Z}\x{85}]$')) AS edge_whitespace,
       count(*) FILTER (WHERE value = '') AS blank,
       count(DISTINCT value) - count(DISTINCT lower(value)) AS case_variants
FROM v WHERE value IS NOT NULL
GROUP BY table_name, column_name

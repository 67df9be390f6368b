-- Eight-rule quality report (DuckDB dialect).
SELECT 'clean_public_entities' AS table_name, 'entity_id_not_null' AS rule, 'drop' AS action,
       CAST(count(*) FILTER (WHERE entity_id IS NOT NULL) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE entity_id IS NULL) AS BIGINT) AS failed FROM public_entities
UNION ALL
SELECT 'clean_performance_indicators', 'indicator_id_not_null', 'drop',
       CAST(count(*) FILTER (WHERE indicator_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE indicator_id IS NULL) AS BIGINT) FROM performance_indicators
UNION ALL
SELECT 'clean_performance_measurements', 'measurement_id_not_null', 'drop',
       CAST(count(*) FILTER (WHERE measurement_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE measurement_id IS NULL) AS BIGINT) FROM performance_measurements
UNION ALL
SELECT 'clean_performance_measurements', 'measurement_date_not_null', 'warn',
       CAST(count(*) FILTER (WHERE measurement_date IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE measurement_date IS NULL) AS BIGINT) FROM {{clean_measurements}}
UNION ALL
SELECT 'clean_beneficiary_satisfaction', 'survey_id_not_null', 'drop',
       CAST(count(*) FILTER (WHERE survey_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE survey_id IS NULL) AS BIGINT) FROM beneficiary_satisfaction
UNION ALL
SELECT 'clean_beneficiary_satisfaction', 'survey_date_not_null', 'warn',
       CAST(count(*) FILTER (WHERE survey_date IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE survey_date IS NULL) AS BIGINT) FROM {{clean_surveys}}
UNION ALL
SELECT 'clean_training_programs', 'training_id_not_null', 'drop',
       CAST(count(*) FILTER (WHERE training_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE training_id IS NULL) AS BIGINT) FROM training_programs
UNION ALL
SELECT 'clean_training_programs', 'start_date_not_null', 'warn',
       CAST(count(*) FILTER (WHERE start_date IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE start_date IS NULL) AS BIGINT) FROM {{clean_trainings}}

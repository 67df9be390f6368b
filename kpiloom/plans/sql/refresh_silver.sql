-- Rows of each clean table after a refresh (DuckDB dialect).
SELECT 'clean_public_entities' AS table_name, count(*) AS rows FROM {{clean_entities}}
UNION ALL SELECT 'clean_performance_indicators', count(*) FROM {{clean_indicators}}
UNION ALL SELECT 'clean_performance_measurements', count(*) FROM {{clean_measurements}}
UNION ALL SELECT 'clean_beneficiary_satisfaction', count(*) FROM {{clean_surveys}}
UNION ALL SELECT 'clean_training_programs', count(*) FROM {{clean_trainings}}

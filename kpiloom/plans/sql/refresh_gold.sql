-- Rows of each dimension and fact after a refresh (DuckDB dialect).
SELECT 'dim_public_entities' AS table_name, count(*) AS rows FROM {{dim_entities}}
UNION ALL SELECT 'dim_performance_indicators', count(*) FROM {{dim_indicators}}
UNION ALL SELECT 'fact_performance_measurements', count(*) FROM {{clean_measurements}}
UNION ALL SELECT 'fact_beneficiary_satisfaction', count(*) FROM {{clean_surveys}}
UNION ALL SELECT 'fact_training_programs', count(*) FROM {{clean_trainings}}

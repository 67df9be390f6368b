-- Fact keys with no dimension row, NULL keys included (DuckDB dialect).
SELECT 'fact_performance_measurements' AS fact_table, 'entity_id' AS key_column, m.entity_id AS key_value,
       count(*) AS rows, min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM {{clean_measurements}} m WHERE m.entity_id IS NULL OR m.entity_id NOT IN (SELECT entity_id FROM {{dim_entities}})
GROUP BY m.entity_id
UNION ALL
SELECT 'fact_performance_measurements', 'indicator_id', m.indicator_id, count(*), min(measurement_date), max(measurement_date)
FROM {{clean_measurements}} m WHERE m.indicator_id IS NULL OR m.indicator_id NOT IN (SELECT indicator_id FROM {{dim_indicators}})
GROUP BY m.indicator_id
UNION ALL
SELECT 'fact_beneficiary_satisfaction', 'entity_id', s.entity_id, count(*), min(survey_date), max(survey_date)
FROM {{clean_surveys}} s WHERE s.entity_id IS NULL OR s.entity_id NOT IN (SELECT entity_id FROM {{dim_entities}})
GROUP BY s.entity_id
UNION ALL
SELECT 'fact_training_programs', 'entity_id', t.entity_id, count(*), min(start_date), max(start_date)
FROM {{clean_trainings}} t WHERE t.entity_id IS NULL OR t.entity_id NOT IN (SELECT entity_id FROM {{dim_entities}})
GROUP BY t.entity_id

-- Raw rows removed by a drop rule, per table and delivery file (DuckDB dialect).
SELECT 'public_entities' AS table_name, _source_file, 'entity_id_not_null' AS rule, count(*) AS rejected, min(_ingest_ts) AS first_ingest_ts
FROM public_entities WHERE entity_id IS NULL GROUP BY _source_file
UNION ALL
SELECT 'performance_indicators', _source_file, 'indicator_id_not_null', count(*), min(_ingest_ts)
FROM performance_indicators WHERE indicator_id IS NULL GROUP BY _source_file
UNION ALL
SELECT 'performance_measurements', _source_file, 'measurement_id_not_null', count(*), min(_ingest_ts)
FROM performance_measurements WHERE measurement_id IS NULL GROUP BY _source_file
UNION ALL
SELECT 'beneficiary_satisfaction', _source_file, 'survey_id_not_null', count(*), min(_ingest_ts)
FROM beneficiary_satisfaction WHERE survey_id IS NULL GROUP BY _source_file
UNION ALL
SELECT 'training_programs', _source_file, 'training_id_not_null', count(*), min(_ingest_ts)
FROM training_programs WHERE training_id IS NULL GROUP BY _source_file

-- Measurements reported by an entity other than the indicator's owner (DuckDB dialect).
SELECT indicator_id, owner_entity_id, entity_id, count(*) AS rows, min(measurement_date) AS first_date,
       max(measurement_date) AS last_date
FROM {{fact_measurements}}
WHERE entity_id IS NOT NULL AND owner_entity_id IS NOT NULL AND entity_id <> owner_entity_id
GROUP BY indicator_id, owner_entity_id, entity_id

-- Entity names shared by several entity ids (DuckDB dialect).
WITH d AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(entity_name_en, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'),
                                       '[\s\p{Z}\x{85}]+', ' ', 'g')) AS name_key, entity_id
  FROM {{dim_entities}} WHERE entity_name_en IS NOT NULL
)
SELECT name_key, count(*) AS entities, list_sort(list(entity_id)) AS entity_ids
FROM d GROUP BY name_key HAVING count(*) >= 2

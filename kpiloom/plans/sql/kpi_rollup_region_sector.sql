-- Attainment rolled up entity -> sector -> region -> total (DuckDB dialect).
WITH f AS (SELECT * FROM {{fact_measurements}} WHERE on_target_flag IS NOT NULL)
SELECT 'entity' AS level, region, sector, entity_id, count(*) AS measured,
       count(*) FILTER (WHERE on_target_flag) AS on_target, 100.0 * count(*) FILTER (WHERE on_target_flag) / count(*) AS attainment_pct
FROM f GROUP BY region, sector, entity_id
UNION ALL
SELECT 'sector', region, sector, NULL, count(*), count(*) FILTER (WHERE on_target_flag),
       100.0 * count(*) FILTER (WHERE on_target_flag) / count(*)
FROM f GROUP BY region, sector
UNION ALL
SELECT 'region', region, NULL, NULL, count(*), count(*) FILTER (WHERE on_target_flag),
       100.0 * count(*) FILTER (WHERE on_target_flag) / count(*)
FROM f GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(*) FILTER (WHERE on_target_flag),
       100.0 * count(*) FILTER (WHERE on_target_flag) / count(*)
FROM f

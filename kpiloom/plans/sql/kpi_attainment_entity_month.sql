-- Share of measurements on or above target per entity and month (DuckDB dialect).
SELECT entity_id, yyyymm, count(*) AS measured, count(*) FILTER (WHERE on_target_flag) AS on_target,
       100.0 * count(*) FILTER (WHERE on_target_flag) / count(*) AS attainment_pct
FROM {{clean_measurements}}
WHERE on_target_flag IS NOT NULL
GROUP BY entity_id, yyyymm

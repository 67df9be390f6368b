-- Three calendar-month rolling attainment per entity (DuckDB dialect).
WITH monthly AS (
  SELECT entity_id, yyyymm, CAST(substr(yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(yyyymm, 6, 2) AS INTEGER) AS m,
         count(*) AS measured, count(*) FILTER (WHERE on_target_flag) AS on_target
  FROM {{clean_measurements}}
  WHERE on_target_flag IS NOT NULL AND entity_id IS NOT NULL AND yyyymm IS NOT NULL
  GROUP BY entity_id, yyyymm
)
SELECT a.entity_id, a.yyyymm, CAST(sum(b.measured) AS BIGINT) AS measured_3m, CAST(sum(b.on_target) AS BIGINT) AS on_target_3m,
       100.0 * sum(b.on_target) / sum(b.measured) AS rolling_3m_pct
FROM monthly a JOIN monthly b ON a.entity_id = b.entity_id AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.entity_id, a.yyyymm

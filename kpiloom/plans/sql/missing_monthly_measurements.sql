-- Calendar months without a report between a pair's first and last month, monthly indicators only (DuckDB dialect).
WITH reported AS (
  SELECT DISTINCT m.entity_id, m.indicator_id,
         CAST(substr(m.yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(m.yyyymm, 6, 2) AS INTEGER) - 1 AS k
  FROM {{clean_measurements}} m
  JOIN {{dim_indicators}} i ON m.indicator_id = i.indicator_id
  WHERE m.entity_id IS NOT NULL AND m.yyyymm IS NOT NULL
    AND lower(regexp_replace(i.measurement_frequency, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'monthly'
), spans AS (
  SELECT entity_id, indicator_id, min(k) AS lo, max(k) AS hi FROM reported GROUP BY entity_id, indicator_id
), every_month AS (
  SELECT entity_id, indicator_id, unnest(range(lo, hi + 1)) AS k FROM spans
)
SELECT e.entity_id, e.indicator_id, printf('%04d-%02d', CAST(e.k // 12 AS INTEGER), CAST(e.k % 12 + 1 AS INTEGER)) AS missing_month
FROM every_month e
ANTI JOIN reported r ON r.entity_id = e.entity_id AND r.indicator_id = e.indicator_id AND r.k = e.k

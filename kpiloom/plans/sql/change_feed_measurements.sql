-- Multiset difference of the clean measurements between 2024-07-01 and 2025-07-01 UTC (DuckDB dialect).
WITH c1 AS (
  WITH performance_measurements AS (SELECT * FROM performance_measurements WHERE _ingest_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
  SELECT * FROM {{clean_measurements}}
), c2 AS (
  WITH performance_measurements AS (SELECT * FROM performance_measurements WHERE _ingest_ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
  SELECT * FROM {{clean_measurements}}
), net AS (
  SELECT * EXCLUDE (sign), sum(sign) AS net FROM (
    SELECT *, 1 AS sign FROM c2 UNION ALL SELECT *, -1 AS sign FROM c1
  ) GROUP BY ALL
)
SELECT CASE WHEN net > 0 THEN 'insert' ELSE 'delete' END AS change_type, * EXCLUDE (net, copy)
FROM (SELECT *, unnest(range(CAST(abs(net) AS BIGINT))) AS copy FROM net WHERE net <> 0)

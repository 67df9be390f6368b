-- Rows of the ten derived tables after a full refresh, with their layer (DuckDB dialect).
SELECT 'silver' AS layer, * FROM {{refresh_silver}}
UNION ALL SELECT 'gold', * FROM {{refresh_gold}}

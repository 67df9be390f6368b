-- The streamed indicator dimension equals the batch dimension (DuckDB dialect).
SELECT * FROM {{dim_indicators}}

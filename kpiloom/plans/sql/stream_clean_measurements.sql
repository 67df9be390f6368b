-- The streamed clean table equals the clean measurements (DuckDB dialect).
SELECT * FROM {{clean_measurements}}

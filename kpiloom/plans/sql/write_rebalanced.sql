-- The rebalanced table holds exactly the clean measurements (DuckDB dialect).
SELECT * FROM {{clean_measurements}}

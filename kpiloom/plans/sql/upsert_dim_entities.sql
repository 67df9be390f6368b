-- The merged entity dimension equals the dimension over all versions (DuckDB dialect).
SELECT * FROM {{dim_entities}}

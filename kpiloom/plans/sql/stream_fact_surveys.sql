-- The streamed, enriched surveys equal the satisfaction fact (DuckDB dialect).
SELECT * FROM {{fact_surveys}}

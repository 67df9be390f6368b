-- The streamed monthly attainment equals the batch report (DuckDB dialect).
SELECT * FROM {{kpi_attainment_entity_month}}

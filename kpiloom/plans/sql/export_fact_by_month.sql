-- Rows per month partition of the exported measurement fact (DuckDB dialect).
SELECT yyyymm, count(*) AS rows FROM {{fact_measurements}} GROUP BY yyyymm

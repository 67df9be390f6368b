-- Yearly attainment and mean variance per indicator, labelled with its current code (DuckDB dialect).
SELECT f.indicator_id, f.year, any_value(f.indicator_code) AS indicator_code, count(*) AS rows,
       count(f.on_target_flag) AS measured, count(*) FILTER (WHERE f.on_target_flag) AS on_target,
       CASE WHEN count(f.on_target_flag) > 0
            THEN 100.0 * count(*) FILTER (WHERE f.on_target_flag) / count(f.on_target_flag) END AS attainment_pct,
       avg(f.variance_pct_calc) AS avg_variance_pct
FROM {{fact_measurements}} f
GROUP BY f.indicator_id, f.year

-- Variance and on-target share per strategic programme and year (DuckDB dialect).
SELECT vision_2030_program, year, count(*) AS rows, count(DISTINCT indicator_id) AS indicators,
       count(DISTINCT entity_id) AS entities, avg(variance_pct_calc) AS avg_variance_pct,
       CASE WHEN count(on_target_flag) > 0
            THEN CAST(count(*) FILTER (WHERE on_target_flag) AS DOUBLE) / count(on_target_flag) END AS on_target_share
FROM {{fact_measurements}}
GROUP BY vision_2030_program, year

-- Reported targets against the indicator's published yearly target (DuckDB dialect).
SELECT indicator_id, year, count(*) AS rows, count(*) FILTER (WHERE target_value = target_value_2024) AS matching,
       count(*) FILTER (WHERE NOT (target_value = target_value_2024)) AS differing,
       min(target_value) AS min_target, max(target_value) AS max_target, any_value(target_value_2024) AS published_target
FROM {{fact_measurements}}
WHERE indicator_id IS NOT NULL AND year IS NOT NULL AND target_value IS NOT NULL AND target_value_2024 IS NOT NULL
GROUP BY indicator_id, year

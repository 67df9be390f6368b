-- Year-over-year change of each entity's mean reported value per indicator (DuckDB dialect).
WITH yearly AS (
  SELECT entity_id, indicator_id, year, avg(actual_value) AS avg_actual
  FROM {{clean_measurements}}
  WHERE entity_id IS NOT NULL AND indicator_id IS NOT NULL AND year IS NOT NULL AND actual_value IS NOT NULL
  GROUP BY entity_id, indicator_id, year
)
SELECT c.entity_id, c.indicator_id, c.year, c.avg_actual, p.avg_actual AS prev_avg_actual,
       CASE WHEN p.avg_actual IS NOT NULL AND p.avg_actual <> 0
            THEN (c.avg_actual - p.avg_actual) / p.avg_actual * 100 END AS yoy_change_pct
FROM yearly c
LEFT JOIN yearly p ON p.entity_id = c.entity_id AND p.indicator_id = c.indicator_id AND p.year = c.year - 1

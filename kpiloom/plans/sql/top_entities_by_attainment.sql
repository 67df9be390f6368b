-- Best entities per year by attainment, at least 30 measurements, top 10 with ties (DuckDB dialect).
WITH per AS (
  SELECT year, entity_id, count(*) AS measured, 100.0 * count(*) FILTER (WHERE on_target_flag) / count(*) AS attainment_pct
  FROM {{fact_measurements}}
  WHERE entity_id IS NOT NULL AND year IS NOT NULL AND on_target_flag IS NOT NULL
  GROUP BY year, entity_id
  HAVING count(*) >= 30
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY attainment_pct DESC) AS INTEGER) AS rank FROM per
)
SELECT r.year, r.entity_id, d.entity_name_en, r.measured, r.attainment_pct, r.rank
FROM ranked r LEFT JOIN {{dim_entities}} d ON r.entity_id = d.entity_id
WHERE r.rank <= 10

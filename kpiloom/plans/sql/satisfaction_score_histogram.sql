-- Whole-point bins of the clamped overall score per entity (DuckDB dialect).
SELECT entity_id, bin, responses, CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY entity_id) AS share
FROM (
  SELECT entity_id, CAST(floor(overall_satisfaction_score) AS INTEGER) AS bin, count(*) AS responses
  FROM {{clean_surveys}}
  WHERE entity_id IS NOT NULL AND overall_satisfaction_score IS NOT NULL
  GROUP BY entity_id, CAST(floor(overall_satisfaction_score) AS INTEGER)
)

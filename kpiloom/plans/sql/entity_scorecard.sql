-- One scorecard row per dimension entity (DuckDB dialect).
WITH m AS (
  SELECT entity_id, count(DISTINCT indicator_id) AS indicators_measured,
         count(*) FILTER (WHERE on_target_flag) AS yes, count(on_target_flag) AS flagged
  FROM {{clean_measurements}} GROUP BY entity_id
), s AS (
  SELECT entity_id, count(*) AS surveys, avg(overall_satisfaction_score) AS avg_overall_satisfaction,
         count(*) FILTER (WHERE would_recommend_flag) AS yes, count(would_recommend_flag) AS answered
  FROM {{clean_surveys}} GROUP BY entity_id
), t AS (
  SELECT entity_id, count(*) AS trainings,
         sum(completed) FILTER (WHERE completed IS NOT NULL AND participants > 0) AS c,
         sum(participants) FILTER (WHERE completed IS NOT NULL AND participants > 0) AS p,
         sum(total_training_cost) AS total_training_cost
  FROM {{clean_trainings}} GROUP BY entity_id
)
SELECT d.entity_id, d.entity_name_en, d.sector, d.region,
       coalesce(m.indicators_measured, 0) AS indicators_measured,
       CASE WHEN m.flagged > 0 THEN 100.0 * m.yes / m.flagged END AS attainment_pct,
       coalesce(s.surveys, 0) AS surveys, s.avg_overall_satisfaction,
       CASE WHEN s.answered > 0 THEN CAST(s.yes AS DOUBLE) / s.answered END AS recommend_rate,
       coalesce(t.trainings, 0) AS trainings,
       CASE WHEN t.p IS NOT NULL THEN t.c / t.p END AS completion_rate,
       t.total_training_cost
FROM {{dim_entities}} d
LEFT JOIN m ON m.entity_id = d.entity_id
LEFT JOIN s ON s.entity_id = d.entity_id
LEFT JOIN t ON t.entity_id = d.entity_id

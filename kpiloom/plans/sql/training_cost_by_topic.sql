-- Training cost efficiency per topic area and delivery method (DuckDB dialect).
SELECT topic_area, delivery_method, count(*) AS programmes, sum(total_training_cost) AS total_cost,
       sum(participants) AS participants, sum(completed) AS completed,
       sum(total_training_cost) / sum(participants) AS cost_per_participant,
       CASE WHEN sum(completed) <> 0 THEN sum(total_training_cost) / sum(completed) END AS cost_per_completion
FROM {{clean_trainings}}
WHERE total_training_cost IS NOT NULL AND participants > 0
GROUP BY topic_area, delivery_method

-- Training delivered per entity and year (DuckDB dialect).
SELECT entity_id, year, count(*) AS programmes, sum(participants) AS participants, sum(completed) AS completed,
       sum(completed) FILTER (WHERE completed IS NOT NULL AND participants > 0)
         / sum(participants) FILTER (WHERE completed IS NOT NULL AND participants > 0) AS completion_rate,
       CAST(sum(training_days) AS BIGINT) AS training_days, sum(total_training_cost) AS total_cost
FROM {{clean_trainings}}
GROUP BY entity_id, year

-- Clean training programmes (DuckDB dialect): inclusive days, completion rate, total cost.
SELECT *,
  CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS training_days,
  CASE WHEN participants > 0 THEN completed / participants END AS completion_rate,
  participants * cost_per_participant AS total_training_cost,
  CAST(year(start_date) AS INTEGER) AS year,
  CAST(month(start_date) AS INTEGER) AS month,
  strftime(start_date, '%Y-%m') AS yyyymm
FROM (
  SELECT
    CAST(training_id AS VARCHAR) AS training_id,
    CAST(entity_id AS VARCHAR) AS entity_id,
    trim(training_name_en, ' ') AS training_name_en,
    trim(training_type, ' ') AS training_type,
    trim(delivery_method, ' ') AS delivery_method,
    start_date,
    end_date,
    CAST(duration_hours AS DOUBLE) AS duration_hours,
    trim(instructor_name, ' ') AS instructor_name,
    trim(trainer_organization, ' ') AS trainer_organization,
    CAST(number_of_participants AS DOUBLE) AS participants,
    CAST(number_completed AS DOUBLE) AS completed,
    CAST(cost_per_participant AS DOUBLE) AS cost_per_participant,
    CAST(overall_rating AS DOUBLE) AS overall_rating,
    trim(category, ' ') AS training_category,
    trim(topic_area, ' ') AS topic_area,
    trim(status, ' ') AS training_status,
    trim(location, ' ') AS location
  FROM training_programs
  WHERE training_id IS NOT NULL
)

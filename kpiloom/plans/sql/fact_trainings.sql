-- Training fact (DuckDB dialect).
SELECT t.entity_id, t.training_id, t.training_name_en, t.training_type, t.delivery_method, t.start_date, t.end_date,
       t.duration_hours, t.instructor_name, t.trainer_organization, t.participants, t.completed,
       t.cost_per_participant, t.overall_rating, t.training_category, t.topic_area, t.training_status, t.location,
       t.training_days, t.completion_rate, t.total_training_cost, t.year, t.month, t.yyyymm,
       e.entity_name_en, e.sector, e.entity_category, e.establishment_date, e.entity_status, e.region,
       e.contact_email, e.contact_phone
FROM {{clean_trainings}} t
LEFT JOIN {{dim_entities}} e ON t.entity_id = e.entity_id

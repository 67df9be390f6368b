-- Mean clamped scores and response volume per entity and month (DuckDB dialect).
SELECT entity_id, yyyymm, count(*) AS responses, avg(overall_satisfaction_score) AS avg_overall,
       avg(service_quality_score) AS avg_service_quality, avg(ease_of_access_score) AS avg_ease_of_access,
       avg(response_time_score) AS avg_response_time, avg(communication_score) AS avg_communication,
       avg(digital_experience_score) AS avg_digital_experience
FROM {{clean_surveys}}
GROUP BY entity_id, yyyymm

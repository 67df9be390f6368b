-- Satisfaction fact (DuckDB dialect).
SELECT s.entity_id, s.survey_id, s.survey_date, s.beneficiary_id, s.beneficiary_type, s.service_category,
       s.overall_satisfaction_score, s.service_quality_score, s.ease_of_access_score, s.response_time_score,
       s.communication_score, s.digital_experience_score, s.would_recommend_flag, s.additional_comments,
       s.response_channel, s.survey_type, s.year, s.month, s.yyyymm,
       e.entity_name_en, e.sector, e.entity_category, e.establishment_date, e.entity_status, e.region,
       e.contact_email, e.contact_phone
FROM {{clean_surveys}} s
LEFT JOIN {{dim_entities}} e ON s.entity_id = e.entity_id

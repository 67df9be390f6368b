-- Clean survey responses (DuckDB dialect): ISO dates, clamped scores, tri-state recommendation.
SELECT *,
  CAST(year(survey_date) AS INTEGER) AS year,
  CAST(month(survey_date) AS INTEGER) AS month,
  strftime(survey_date, '%Y-%m') AS yyyymm
FROM (
  SELECT
    CAST(survey_id AS VARCHAR) AS survey_id,
    CAST(entity_id AS VARCHAR) AS entity_id,
    CASE length(d) WHEN 4 THEN try_cast(d || '-01-01' AS DATE) WHEN 7 THEN try_cast(d || '-01' AS DATE)
                   WHEN 10 THEN try_cast(d AS DATE) END AS survey_date,
    CAST(beneficiary_id AS VARCHAR) AS beneficiary_id,
    trim(beneficiary_type, ' ') AS beneficiary_type,
    trim(service_category, ' ') AS service_category,
    CASE WHEN s1 IS NULL THEN NULL WHEN isnan(s1) THEN 10.0 ELSE greatest(0.0, least(10.0, s1)) END AS overall_satisfaction_score,
    CASE WHEN s2 IS NULL THEN NULL WHEN isnan(s2) THEN 10.0 ELSE greatest(0.0, least(10.0, s2)) END AS service_quality_score,
    CASE WHEN s3 IS NULL THEN NULL WHEN isnan(s3) THEN 10.0 ELSE greatest(0.0, least(10.0, s3)) END AS ease_of_access_score,
    CASE WHEN s4 IS NULL THEN NULL WHEN isnan(s4) THEN 10.0 ELSE greatest(0.0, least(10.0, s4)) END AS response_time_score,
    CASE WHEN s5 IS NULL THEN NULL WHEN isnan(s5) THEN 10.0 ELSE greatest(0.0, least(10.0, s5)) END AS communication_score,
    CASE WHEN s6 IS NULL THEN NULL WHEN isnan(s6) THEN 10.0 ELSE greatest(0.0, least(10.0, s6)) END AS digital_experience_score,
    CASE WHEN lower(trim(would_recommend, ' ')) IN ('yes', 'y', 'true', '1') THEN TRUE
         WHEN lower(trim(would_recommend, ' ')) IN ('no', 'n', 'false', '0') THEN FALSE END AS would_recommend_flag,
    trim(additional_comments, ' ') AS additional_comments,
    trim(response_channel, ' ') AS response_channel,
    trim(survey_type, ' ') AS survey_type
  FROM (
    SELECT *,
      NULLIF(regexp_extract(survey_date, '^[\s\p{Z}\x{85}]*(\d{4}(?:-\d{2}(?:-\d{2})?)?)[\s\p{Z}\x{85}]*$', 1), '') AS d,
      CAST(overall_satisfaction_score AS DOUBLE) AS s1,
      CAST(service_quality_score AS DOUBLE) AS s2,
      CAST(ease_of_access_score AS DOUBLE) AS s3,
      CAST(response_time_score AS DOUBLE) AS s4,
      CAST(NULLIF(regexp_extract(communication_score, '^[\s\p{Z}\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\p{Z}\x{85}]*$', 1), '') AS DOUBLE) AS s5,
      CAST(digital_experience_score AS DOUBLE) AS s6
    FROM beneficiary_satisfaction
    WHERE survey_id IS NOT NULL
  )
)

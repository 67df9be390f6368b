-- Pearson correlation of each clamped score with the recommendation flag per category (DuckDB dialect).
WITH s AS (SELECT *, CASE WHEN would_recommend_flag THEN 1.0 ELSE 0.0 END AS y FROM {{clean_surveys}} WHERE would_recommend_flag IS NOT NULL),
long AS (
  SELECT service_category, 'overall_satisfaction_score' AS score_name, overall_satisfaction_score AS x, y FROM s
  UNION ALL SELECT service_category, 'service_quality_score', service_quality_score, y FROM s
  UNION ALL SELECT service_category, 'ease_of_access_score', ease_of_access_score, y FROM s
  UNION ALL SELECT service_category, 'response_time_score', response_time_score, y FROM s
  UNION ALL SELECT service_category, 'communication_score', communication_score, y FROM s
  UNION ALL SELECT service_category, 'digital_experience_score', digital_experience_score, y FROM s
)
SELECT service_category, score_name, count(x) AS n,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM (SELECT service_category, score_name, x, CASE WHEN x IS NOT NULL THEN y END AS y FROM long)
GROUP BY service_category, score_name

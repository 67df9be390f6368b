-- Raw texts that the clean layer's conversions turn into NULL (DuckDB dialect).
SELECT 'performance_measurements' AS table_name, 'actual_value' AS column_name, actual_value AS raw_value, count(*) AS occurrences
FROM performance_measurements
WHERE measurement_id IS NOT NULL AND actual_value IS NOT NULL
  AND NOT regexp_matches(actual_value, '^[\s\p{Z}\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\p{Z}\x{85}]*$')
GROUP BY actual_value
UNION ALL
SELECT 'beneficiary_satisfaction', 'communication_score', communication_score, count(*)
FROM beneficiary_satisfaction
WHERE survey_id IS NOT NULL AND communication_score IS NOT NULL
  AND NOT regexp_matches(communication_score, '^[\s\p{Z}\x{85}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\p{Z}\x{85}]*$')
GROUP BY communication_score
UNION ALL
SELECT 'beneficiary_satisfaction', 'survey_date', survey_date, count(*)
FROM (
  SELECT survey_date, NULLIF(regexp_extract(survey_date, '^[\s\p{Z}\x{85}]*(\d{4}(?:-\d{2}(?:-\d{2})?)?)[\s\p{Z}\x{85}]*$', 1), '') AS d
  FROM beneficiary_satisfaction WHERE survey_id IS NOT NULL AND survey_date IS NOT NULL
)
WHERE (CASE length(d) WHEN 4 THEN try_cast(d || '-01-01' AS DATE) WHEN 7 THEN try_cast(d || '-01' AS DATE)
                      WHEN 10 THEN try_cast(d AS DATE) END) IS NULL
GROUP BY survey_date

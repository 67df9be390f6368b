-- Recommendation rate per service category and quarter (DuckDB dialect).
SELECT service_category, printf('%d-Q%d', year, (month + 2) // 3) AS quarter,
       count(would_recommend_flag) AS answered, count(*) FILTER (WHERE would_recommend_flag) AS yes,
       count(*) FILTER (WHERE NOT would_recommend_flag) AS no, count(*) FILTER (WHERE would_recommend_flag IS NULL) AS unanswered,
       CASE WHEN count(would_recommend_flag) > 0
            THEN CAST(count(*) FILTER (WHERE would_recommend_flag) AS DOUBLE) / count(would_recommend_flag) END AS recommend_rate
FROM {{clean_surveys}}
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY service_category, printf('%d-Q%d', year, (month + 2) // 3)

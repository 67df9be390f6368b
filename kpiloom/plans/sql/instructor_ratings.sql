-- Mean rating per instructor, names compared without surrounding white space or case (DuckDB dialect).
SELECT lower(regexp_replace(instructor_name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS instructor,
       count(*) AS programmes, sum(participants) AS participants, avg(overall_rating) AS avg_rating,
       min(overall_rating) AS min_rating, max(overall_rating) AS max_rating
FROM {{clean_trainings}}
WHERE instructor_name IS NOT NULL AND overall_rating IS NOT NULL
GROUP BY 1

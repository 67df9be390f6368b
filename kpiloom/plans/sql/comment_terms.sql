-- Top 20 words per service category by comments containing them, ties kept (DuckDB dialect).
WITH c AS (
  SELECT row_number() OVER () AS cid, service_category,
         list_filter(list_transform(regexp_extract_all(additional_comments, '[\p{L}\p{N}]+'), lambda w: lower(w)), lambda w: length(w) >= 3) AS words
  FROM {{clean_surveys}} WHERE additional_comments IS NOT NULL
), w AS (
  SELECT cid, service_category, unnest(words) AS term FROM c
), t AS (
  SELECT service_category, term, count(DISTINCT cid) AS comments, count(*) AS occurrences FROM w GROUP BY service_category, term
)
SELECT service_category, term, comments, occurrences, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY service_category ORDER BY comments DESC) AS INTEGER) AS rank FROM t
) WHERE rank <= 20

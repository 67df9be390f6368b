-- Deliveries, rows, arrival span and newest business date per raw table (DuckDB dialect).
SELECT 'public_entities' AS table_name, count(*) AS rows, count(DISTINCT _source_file) AS files,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts,
       count(*) FILTER (WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM public_entities)) AS last_delivery_rows,
       CAST(NULL AS DATE) AS last_business_date
FROM public_entities
UNION ALL
SELECT 'performance_indicators', count(*), count(DISTINCT _source_file), min(_ingest_ts), max(_ingest_ts),
       count(*) FILTER (WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM performance_indicators)), CAST(NULL AS DATE)
FROM performance_indicators
UNION ALL
SELECT 'performance_measurements', count(*), count(DISTINCT _source_file), min(_ingest_ts), max(_ingest_ts),
       count(*) FILTER (WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM performance_measurements)), max(measurement_date)
FROM performance_measurements
UNION ALL
SELECT 'beneficiary_satisfaction', count(*), count(DISTINCT _source_file), min(_ingest_ts), max(_ingest_ts),
       count(*) FILTER (WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM beneficiary_satisfaction)),
       max(CASE length(d) WHEN 4 THEN try_cast(d || '-01-01' AS DATE) WHEN 7 THEN try_cast(d || '-01' AS DATE)
                          WHEN 10 THEN try_cast(d AS DATE) END)
FROM (SELECT *, NULLIF(regexp_extract(survey_date, '^[\s\p{Z}\x{85}]*(\d{4}(?:-\d{2}(?:-\d{2})?)?)[\s\p{Z}\x{85}]*$', 1), '') AS d
      FROM beneficiary_satisfaction)
UNION ALL
SELECT 'training_programs', count(*), count(DISTINCT _source_file), min(_ingest_ts), max(_ingest_ts),
       count(*) FILTER (WHERE _ingest_ts = (SELECT max(_ingest_ts) FROM training_programs)), max(start_date)
FROM training_programs

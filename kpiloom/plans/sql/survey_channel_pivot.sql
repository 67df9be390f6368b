-- Monthly responses per response channel (DuckDB dialect).
WITH s AS (
  SELECT yyyymm, lower(regexp_replace(response_channel, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS channel
  FROM {{clean_surveys}} WHERE yyyymm IS NOT NULL
)
SELECT yyyymm,
  count(*) FILTER (WHERE channel = 'web') AS web,
  count(*) FILTER (WHERE channel = 'mobile app') AS mobile_app,
  count(*) FILTER (WHERE channel = 'phone') AS phone,
  count(*) FILTER (WHERE channel = 'kiosk') AS kiosk,
  count(*) FILTER (WHERE channel = 'email') AS email,
  count(*) FILTER (WHERE channel = 'in person') AS in_person,
  count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('web', 'mobile app', 'phone', 'kiosk', 'email', 'in person')) AS other,
  count(*) AS total
FROM s GROUP BY yyyymm

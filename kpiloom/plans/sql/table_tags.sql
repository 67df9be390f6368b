-- Comment and tags of the ten derived tables (DuckDB dialect).
SELECT * FROM (VALUES
  ('clean_public_entities', 'silver', 'silver', TRUE, TRUE),
  ('clean_performance_indicators', 'silver', 'silver', TRUE, TRUE),
  ('clean_performance_measurements', 'silver', 'silver', TRUE, TRUE),
  ('clean_beneficiary_satisfaction', 'silver', 'silver', TRUE, TRUE),
  ('clean_training_programs', 'silver', 'silver', TRUE, TRUE),
  ('dim_public_entities', 'gold', 'gold', TRUE, TRUE),
  ('dim_performance_indicators', 'gold', 'gold', TRUE, TRUE),
  ('fact_performance_measurements', 'gold', 'gold', TRUE, TRUE),
  ('fact_beneficiary_satisfaction', 'gold', 'gold', TRUE, TRUE),
  ('fact_training_programs', 'gold', 'gold', TRUE, TRUE)
) AS t(table_name, quality, layer, has_comment, change_feed)

-- Measurement fact (DuckDB dialect): clean measurements with current indicator and measuring-entity attributes.
SELECT m.entity_id, m.indicator_id, m.measurement_id, m.measurement_date, m.measurement_period, m.actual_value,
       m.target_value, m.baseline_value, m.variance_percentage, m.status, m.performance_level, m.trend, m.data_source,
       m.verified_date, m.verified_by, m.notes, m.year, m.month, m.yyyymm, m.variance_pct_calc, m.on_target_flag,
       i.indicator_code, i.indicator_name_en, i.indicator_category, i.indicator_subcategory, i.unit,
       i.measurement_frequency, i.target_value_2024, i.baseline_value_2023, i.indicator_status, i.owner_entity_id,
       i.vision_2030_program,
       e.entity_name_en, e.sector, e.entity_category, e.establishment_date, e.entity_status, e.region,
       e.contact_email, e.contact_phone
FROM {{clean_measurements}} m
LEFT JOIN {{dim_indicators}} i ON m.indicator_id = i.indicator_id
LEFT JOIN {{dim_entities}} e ON m.entity_id = e.entity_id

-- rows, NULLs, distinct non-NULL values and blank texts of every raw column (DuckDB dialect).
SELECT 'public_entities' AS table_name, 'entity_id' AS column_name, count(*) AS rows, count(*) - count(entity_id) AS nulls, count(DISTINCT entity_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'entity_name_en' AS column_name, count(*) AS rows, count(*) - count(entity_name_en) AS nulls, count(DISTINCT entity_name_en) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(entity_name_en, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'entity_name_ar' AS column_name, count(*) AS rows, count(*) - count(entity_name_ar) AS nulls, count(DISTINCT entity_name_ar) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(entity_name_ar, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'sector' AS column_name, count(*) AS rows, count(*) - count(sector) AS nulls, count(DISTINCT sector) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(sector, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(category, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'establishment_date' AS column_name, count(*) AS rows, count(*) - count(establishment_date) AS nulls, count(DISTINCT establishment_date) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(status, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) - count(region) AS nulls, count(DISTINCT region) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(region, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'contact_email' AS column_name, count(*) AS rows, count(*) - count(contact_email) AS nulls, count(DISTINCT contact_email) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(contact_email, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, 'contact_phone' AS column_name, count(*) AS rows, count(*) - count(contact_phone) AS nulls, count(DISTINCT contact_phone) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(contact_phone, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, '_ingest_ts' AS column_name, count(*) AS rows, count(*) - count(_ingest_ts) AS nulls, count(DISTINCT _ingest_ts) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'public_entities' AS table_name, '_source_file' AS column_name, count(*) AS rows, count(*) - count(_source_file) AS nulls, count(DISTINCT _source_file) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(_source_file, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM public_entities
UNION ALL
SELECT 'performance_indicators' AS table_name, 'indicator_id' AS column_name, count(*) AS rows, count(*) - count(indicator_id) AS nulls, count(DISTINCT indicator_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'indicator_code' AS column_name, count(*) AS rows, count(*) - count(indicator_code) AS nulls, count(DISTINCT indicator_code) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(indicator_code, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'indicator_name_en' AS column_name, count(*) AS rows, count(*) - count(indicator_name_en) AS nulls, count(DISTINCT indicator_name_en) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(indicator_name_en, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(category, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'subcategory' AS column_name, count(*) AS rows, count(*) - count(subcategory) AS nulls, count(DISTINCT subcategory) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(subcategory, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'unit' AS column_name, count(*) AS rows, count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(unit, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'measurement_frequency' AS column_name, count(*) AS rows, count(*) - count(measurement_frequency) AS nulls, count(DISTINCT measurement_frequency) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(measurement_frequency, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'target_value_2024' AS column_name, count(*) AS rows, count(*) - count(target_value_2024) AS nulls, count(DISTINCT target_value_2024) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'baseline_value_2023' AS column_name, count(*) AS rows, count(*) - count(baseline_value_2023) AS nulls, count(DISTINCT baseline_value_2023) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(status, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'entity_id' AS column_name, count(*) AS rows, count(*) - count(entity_id) AS nulls, count(DISTINCT entity_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, 'vision_2030_program' AS column_name, count(*) AS rows, count(*) - count(vision_2030_program) AS nulls, count(DISTINCT vision_2030_program) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(vision_2030_program, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, '_ingest_ts' AS column_name, count(*) AS rows, count(*) - count(_ingest_ts) AS nulls, count(DISTINCT _ingest_ts) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_indicators' AS table_name, '_source_file' AS column_name, count(*) AS rows, count(*) - count(_source_file) AS nulls, count(DISTINCT _source_file) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(_source_file, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_indicators
UNION ALL
SELECT 'performance_measurements' AS table_name, 'measurement_id' AS column_name, count(*) AS rows, count(*) - count(measurement_id) AS nulls, count(DISTINCT measurement_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'indicator_id' AS column_name, count(*) AS rows, count(*) - count(indicator_id) AS nulls, count(DISTINCT indicator_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'entity_id' AS column_name, count(*) AS rows, count(*) - count(entity_id) AS nulls, count(DISTINCT entity_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'measurement_date' AS column_name, count(*) AS rows, count(*) - count(measurement_date) AS nulls, count(DISTINCT measurement_date) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'measurement_period' AS column_name, count(*) AS rows, count(*) - count(measurement_period) AS nulls, count(DISTINCT measurement_period) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(measurement_period, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'actual_value' AS column_name, count(*) AS rows, count(*) - count(actual_value) AS nulls, count(DISTINCT actual_value) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(actual_value, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'target_value' AS column_name, count(*) AS rows, count(*) - count(target_value) AS nulls, count(DISTINCT target_value) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'baseline_value' AS column_name, count(*) AS rows, count(*) - count(baseline_value) AS nulls, count(DISTINCT baseline_value) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'variance_percentage' AS column_name, count(*) AS rows, count(*) - count(variance_percentage) AS nulls, count(DISTINCT variance_percentage) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(status, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'performance_level' AS column_name, count(*) AS rows, count(*) - count(performance_level) AS nulls, count(DISTINCT performance_level) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(performance_level, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'trend' AS column_name, count(*) AS rows, count(*) - count(trend) AS nulls, count(DISTINCT trend) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(trend, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'data_source' AS column_name, count(*) AS rows, count(*) - count(data_source) AS nulls, count(DISTINCT data_source) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(data_source, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'verified_date' AS column_name, count(*) AS rows, count(*) - count(verified_date) AS nulls, count(DISTINCT verified_date) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'verified_by' AS column_name, count(*) AS rows, count(*) - count(verified_by) AS nulls, count(DISTINCT verified_by) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(verified_by, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'notes' AS column_name, count(*) AS rows, count(*) - count(notes) AS nulls, count(DISTINCT notes) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(notes, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, 'confidence_level' AS column_name, count(*) AS rows, count(*) - count(confidence_level) AS nulls, count(DISTINCT confidence_level) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(confidence_level, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, '_ingest_ts' AS column_name, count(*) AS rows, count(*) - count(_ingest_ts) AS nulls, count(DISTINCT _ingest_ts) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'performance_measurements' AS table_name, '_source_file' AS column_name, count(*) AS rows, count(*) - count(_source_file) AS nulls, count(DISTINCT _source_file) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(_source_file, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM performance_measurements
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'survey_id' AS column_name, count(*) AS rows, count(*) - count(survey_id) AS nulls, count(DISTINCT survey_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'entity_id' AS column_name, count(*) AS rows, count(*) - count(entity_id) AS nulls, count(DISTINCT entity_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'survey_date' AS column_name, count(*) AS rows, count(*) - count(survey_date) AS nulls, count(DISTINCT survey_date) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(survey_date, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'beneficiary_id' AS column_name, count(*) AS rows, count(*) - count(beneficiary_id) AS nulls, count(DISTINCT beneficiary_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'beneficiary_type' AS column_name, count(*) AS rows, count(*) - count(beneficiary_type) AS nulls, count(DISTINCT beneficiary_type) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(beneficiary_type, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'service_category' AS column_name, count(*) AS rows, count(*) - count(service_category) AS nulls, count(DISTINCT service_category) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(service_category, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'overall_satisfaction_score' AS column_name, count(*) AS rows, count(*) - count(overall_satisfaction_score) AS nulls, count(DISTINCT overall_satisfaction_score) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'service_quality_score' AS column_name, count(*) AS rows, count(*) - count(service_quality_score) AS nulls, count(DISTINCT service_quality_score) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'ease_of_access_score' AS column_name, count(*) AS rows, count(*) - count(ease_of_access_score) AS nulls, count(DISTINCT ease_of_access_score) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'response_time_score' AS column_name, count(*) AS rows, count(*) - count(response_time_score) AS nulls, count(DISTINCT response_time_score) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'communication_score' AS column_name, count(*) AS rows, count(*) - count(communication_score) AS nulls, count(DISTINCT communication_score) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(communication_score, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'digital_experience_score' AS column_name, count(*) AS rows, count(*) - count(digital_experience_score) AS nulls, count(DISTINCT digital_experience_score) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'would_recommend' AS column_name, count(*) AS rows, count(*) - count(would_recommend) AS nulls, count(DISTINCT would_recommend) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(would_recommend, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'additional_comments' AS column_name, count(*) AS rows, count(*) - count(additional_comments) AS nulls, count(DISTINCT additional_comments) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(additional_comments, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'response_channel' AS column_name, count(*) AS rows, count(*) - count(response_channel) AS nulls, count(DISTINCT response_channel) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(response_channel, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, 'survey_type' AS column_name, count(*) AS rows, count(*) - count(survey_type) AS nulls, count(DISTINCT survey_type) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(survey_type, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, '_ingest_ts' AS column_name, count(*) AS rows, count(*) - count(_ingest_ts) AS nulls, count(DISTINCT _ingest_ts) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'beneficiary_satisfaction' AS table_name, '_source_file' AS column_name, count(*) AS rows, count(*) - count(_source_file) AS nulls, count(DISTINCT _source_file) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(_source_file, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM beneficiary_satisfaction
UNION ALL
SELECT 'training_programs' AS table_name, 'training_id' AS column_name, count(*) AS rows, count(*) - count(training_id) AS nulls, count(DISTINCT training_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'entity_id' AS column_name, count(*) AS rows, count(*) - count(entity_id) AS nulls, count(DISTINCT entity_id) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'training_name_en' AS column_name, count(*) AS rows, count(*) - count(training_name_en) AS nulls, count(DISTINCT training_name_en) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(training_name_en, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'training_type' AS column_name, count(*) AS rows, count(*) - count(training_type) AS nulls, count(DISTINCT training_type) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(training_type, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'delivery_method' AS column_name, count(*) AS rows, count(*) - count(delivery_method) AS nulls, count(DISTINCT delivery_method) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(delivery_method, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'start_date' AS column_name, count(*) AS rows, count(*) - count(start_date) AS nulls, count(DISTINCT start_date) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'end_date' AS column_name, count(*) AS rows, count(*) - count(end_date) AS nulls, count(DISTINCT end_date) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'duration_hours' AS column_name, count(*) AS rows, count(*) - count(duration_hours) AS nulls, count(DISTINCT duration_hours) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'instructor_name' AS column_name, count(*) AS rows, count(*) - count(instructor_name) AS nulls, count(DISTINCT instructor_name) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(instructor_name, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'trainer_organization' AS column_name, count(*) AS rows, count(*) - count(trainer_organization) AS nulls, count(DISTINCT trainer_organization) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(trainer_organization, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'number_of_participants' AS column_name, count(*) AS rows, count(*) - count(number_of_participants) AS nulls, count(DISTINCT number_of_participants) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'number_completed' AS column_name, count(*) AS rows, count(*) - count(number_completed) AS nulls, count(DISTINCT number_completed) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'cost_per_participant' AS column_name, count(*) AS rows, count(*) - count(cost_per_participant) AS nulls, count(DISTINCT cost_per_participant) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'overall_rating' AS column_name, count(*) AS rows, count(*) - count(overall_rating) AS nulls, count(DISTINCT overall_rating) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(category, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'topic_area' AS column_name, count(*) AS rows, count(*) - count(topic_area) AS nulls, count(DISTINCT topic_area) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(topic_area, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(status, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) - count(location) AS nulls, count(DISTINCT location) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(location, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, '_ingest_ts' AS column_name, count(*) AS rows, count(*) - count(_ingest_ts) AS nulls, count(DISTINCT _ingest_ts) AS distinct_values, CAST(0 AS BIGINT) AS blank FROM training_programs
UNION ALL
SELECT 'training_programs' AS table_name, '_source_file' AS column_name, count(*) AS rows, count(*) - count(_source_file) AS nulls, count(DISTINCT _source_file) AS distinct_values, CAST(count(*) FILTER (WHERE regexp_matches(_source_file, '^[\s\p{Z}\x{85}]*$')) AS BIGINT) AS blank FROM training_programs

"""Catalog of the jobs by name: every job takes ``(spark, data_dir)`` and returns
a DataFrame. Used by the command line (``python -m kpiloom``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kpiloom.plans import (
    clean,
    deliveries,
    feeds,
    follow,
    gate,
    kpi,
    load,
    maintenance,
    models,
    monitoring,
    refresh,
    satisfaction,
    star,
    streams,
    training,
    versions,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "clean_entities": clean.clean_entities_job,
        "clean_indicators": clean.clean_indicators_job,
        "clean_measurements": clean.clean_measurements_job,
        "clean_surveys": clean.clean_surveys_job,
        "clean_trainings": clean.clean_trainings_job,
        "quality_report": clean.quality_report_job,
        "dim_entities": star.dim_entities_job,
        "dim_indicators": star.dim_indicators_job,
        "fact_measurements": star.fact_measurements_job,
        "fact_surveys": star.fact_surveys_job,
        "fact_trainings": star.fact_trainings_job,
        "kpi_attainment_entity_month": kpi.kpi_attainment_entity_month_job,
        "kpi_attainment_indicator_year": kpi.kpi_attainment_indicator_year_job,
        "kpi_variance_by_program": kpi.kpi_variance_by_program_job,
        "latest_indicator_value": kpi.latest_indicator_value_job,
        "indicator_yoy_change": kpi.indicator_yoy_change_job,
        "rolling_attainment_3m": kpi.rolling_attainment_3m_job,
        "top_entities_by_attainment": kpi.top_entities_by_attainment_job,
        "kpi_rollup_region_sector": kpi.kpi_rollup_region_sector_job,
        "missing_monthly_measurements": kpi.missing_monthly_measurements_job,
        "owner_mismatch_measurements": kpi.owner_mismatch_measurements_job,
        "target_consistency": kpi.target_consistency_job,
        "satisfaction_entity_month": satisfaction.satisfaction_entity_month_job,
        "recommend_rate_service": satisfaction.recommend_rate_service_job,
        "satisfaction_score_histogram": satisfaction.satisfaction_score_histogram_job,
        "survey_channel_pivot": satisfaction.survey_channel_pivot_job,
        "comment_terms": satisfaction.comment_terms_job,
        "approx_distinct_beneficiaries": satisfaction.approx_distinct_beneficiaries_job,
        "approx_score_quantiles": satisfaction.approx_score_quantiles_job,
        "survey_drivers": satisfaction.survey_drivers_job,
        "training_summary_entity_year": training.training_summary_entity_year_job,
        "training_cost_by_topic": training.training_cost_by_topic_job,
        "instructor_ratings": training.instructor_ratings_job,
        "late_arrivals": monitoring.late_arrivals_job,
        "feed_freshness": monitoring.feed_freshness_job,
        "column_profile": monitoring.column_profile_job,
        "ingest_lag_quantiles": monitoring.ingest_lag_quantiles_job,
        "text_hygiene_report": monitoring.text_hygiene_report_job,
        "unparseable_values": monitoring.unparseable_values_job,
        "raw_schema_check": monitoring.raw_schema_check_job,
        "quarantine_rejects": monitoring.quarantine_rejects_job,
        "dim_entities_history": versions.dim_entities_history_job,
        "fact_measurements_as_of": versions.fact_measurements_as_of_job,
        "change_feed_entities": versions.change_feed_entities_job,
        "change_feed_indicators": versions.change_feed_indicators_job,
        "change_feed_measurements": versions.change_feed_measurements_job,
        "dedup_measurements": deliveries.dedup_measurements_job,
        "duplicate_measurements": deliveries.duplicate_measurements_job,
        "duplicate_entity_names": deliveries.duplicate_entity_names_job,
        "measurement_anomalies": deliveries.measurement_anomalies_job,
        "orphan_keys_report": deliveries.orphan_keys_report_job,
        "entity_scorecard": deliveries.entity_scorecard_job,
        "load_csv_to_facts": load.load_csv_to_facts_job,
        "gated_load": gate.gated_load_job,
        "raw_typed_tables": feeds.raw_typed_tables_job,
        "refresh_change_feeds": refresh.refresh_change_feeds,
        "follow_change_feeds": follow.follow_change_feeds,
        "cluster_measurements": maintenance.cluster_measurements_job,
        "attainment_revisions": kpi.attainment_revisions_job,
        "withdraw_deliveries": refresh.withdraw_deliveries,
        "refresh_silver": refresh.refresh_silver_job,
        "refresh_gold": refresh.refresh_gold_job,
        "refresh_all": refresh.refresh_all_job,
        "table_tags": refresh.table_tags_job,
        "write_rebalanced": maintenance.write_rebalanced_job,
        "export_fact_by_month": maintenance.export_fact_by_month_job,
        "upsert_dim_entities": maintenance.upsert_dim_entities_job,
        "predict_would_recommend": models.predict_would_recommend_job,
        "satisfaction_segments": models.satisfaction_segments_job,
        "forecast_indicator_actuals": models.forecast_indicator_actuals_job,
        "raw_entities": feeds.raw_entities_job,
        "raw_indicators": feeds.raw_indicators_job,
        "raw_measurements": feeds.raw_measurements_job,
        "raw_surveys": feeds.raw_surveys_job,
        "raw_trainings": feeds.raw_trainings_job,
        "ingest_feeds": feeds.ingest_feeds_job,
        "ingest_schema_evolution": feeds.ingest_schema_evolution_job,
        "ingest_infer_types": feeds.ingest_infer_types_job,
        "ingest_type_drift": feeds.ingest_type_drift_job,
        "ingest_drift_counts": feeds.ingest_drift_counts_job,
        "ingest_incremental": streams.ingest_incremental_job,
        "stream_clean_measurements": streams.stream_clean_measurements_job,
        "stream_fact_surveys": streams.stream_fact_surveys_job,
        "stream_attainment_monthly": streams.stream_attainment_monthly_job,
        "stream_dedup_measurements": streams.stream_dedup_measurements_job,
        "stream_rule_counts": streams.stream_rule_counts_job,
        "stream_upsert_dim_indicators": streams.stream_upsert_dim_indicators_job,
}

"""Clean ("silver") layer: one standardised table per raw feed.

Each clean table is a fixed select list over its raw table (new raw columns stop
here), the named quality rules of the table, and derived measures. Versions,
resends and exact copies all stay: deduplication happens only in dimensions.
Every step is a narrow projection or filter, so a clean table is built in one
pass without a shuffle, and the key rule is pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import measures as M
from kpiloom.functions import standardize as S
from kpiloom.operators.quality import DROP, WARN, Rule, apply_rules, not_null, rule_report
from kpiloom.sources import raw

# Conversions a column spec may ask for.
KEY, TEXT, LOWER, DOUBLE, DATE, SCORE, FLAG, KEEP = "key", "text", "lower", "double", "date", "score", "flag", "keep"


@dataclass(frozen=True)
class CleanTable:
    name: str  # clean table name
    raw_table: str
    columns: tuple[tuple[str, str, str], ...]  # (output, raw column, conversion)
    rules: tuple[Rule, ...]
    comment: str
    derive: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)

    @property
    def raw_columns(self) -> list[str]:
        return [src for _, src, _ in self.columns]


def _convert(df: DataFrame, src: str, how: str) -> Column:
    dtype = df.schema[src].dataType
    if how == KEY:
        return S.key_text(src)
    if how == TEXT:
        return S.trim_spaces(src)
    if how == LOWER:
        return S.trim_lower(src)
    if how == DOUBLE:
        return S.as_double(src, dtype)
    if how == DATE:
        return S.as_date(src, dtype)
    if how == SCORE:
        return M.clamp(S.as_double(src, dtype))
    if how == FLAG:
        return M.tri_state(src)
    return F.col(src)


def standardize(df: DataFrame, table: CleanTable, carry: tuple[str, ...] = ()) -> DataFrame:
    """The select list of ``table`` applied to its raw rows (before the rules).

    ``carry`` names raw columns passed through unchanged after the clean ones
    (for example the arrival stamp and source file of a delivery)."""
    cols = [_convert(df, src, how).alias(out) for out, src, how in table.columns]
    return table.derive(df.select(*cols, *[F.col(c) for c in carry]))


def _measurement_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **M.calendar_columns("measurement_date"),
            "variance_pct_calc": M.variance_pct("actual_value", "target_value", "variance_percentage"),
            "on_target_flag": M.on_target("actual_value", "target_value"),
        }
    )


def _survey_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(M.calendar_columns("survey_date"))


def _training_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "training_days": M.inclusive_days("start_date", "end_date"),
            "completion_rate": M.completion_rate("completed", "participants"),
            "total_training_cost": M.total_cost("participants", "cost_per_participant"),
            **M.calendar_columns("start_date"),
        }
    )


ENTITIES = CleanTable(
    name="clean_public_entities",
    raw_table=raw.ENTITIES,
    columns=(
        ("entity_id", "entity_id", KEY),
        ("entity_name_en", "entity_name_en", TEXT),
        ("sector", "sector", TEXT),
        ("entity_category", "category", TEXT),
        ("establishment_date", "establishment_date", DATE),
        ("entity_status", "status", TEXT),
        ("region", "region", TEXT),
        ("contact_email", "contact_email", LOWER),
        ("contact_phone", "contact_phone", KEY),
        ("_ingest_timestamp", "_ingest_ts", KEEP),
    ),
    rules=(not_null("entity_id"),),
    comment="Clean public entity versions: standardised text, keys as text, every version with its arrival stamp.",
)

INDICATORS = CleanTable(
    name="clean_performance_indicators",
    raw_table=raw.INDICATORS,
    columns=(
        ("indicator_id", "indicator_id", KEY),
        ("indicator_code", "indicator_code", TEXT),
        ("indicator_name_en", "indicator_name_en", TEXT),
        ("indicator_category", "category", TEXT),
        ("indicator_subcategory", "subcategory", TEXT),
        ("unit", "unit", TEXT),
        ("measurement_frequency", "measurement_frequency", TEXT),
        ("target_value_2024", "target_value_2024", DOUBLE),
        ("baseline_value_2023", "baseline_value_2023", DOUBLE),
        ("indicator_status", "status", TEXT),
        ("owner_entity_id", "entity_id", KEY),
        ("vision_2030_program", "vision_2030_program", TEXT),
        ("_ingest_timestamp", "_ingest_ts", KEEP),
    ),
    rules=(not_null("indicator_id"),),
    comment="Clean performance indicator versions: standardised text, numeric targets, owning entity.",
)

MEASUREMENTS = CleanTable(
    name="clean_performance_measurements",
    raw_table=raw.MEASUREMENTS,
    columns=(
        ("measurement_id", "measurement_id", KEY),
        ("indicator_id", "indicator_id", KEY),
        ("entity_id", "entity_id", KEY),
        ("measurement_date", "measurement_date", DATE),
        ("measurement_period", "measurement_period", TEXT),
        ("actual_value", "actual_value", DOUBLE),
        ("target_value", "target_value", DOUBLE),
        ("baseline_value", "baseline_value", DOUBLE),
        ("variance_percentage", "variance_percentage", DOUBLE),
        ("status", "status", TEXT),
        ("performance_level", "performance_level", TEXT),
        ("trend", "trend", TEXT),
        ("data_source", "data_source", TEXT),
        ("verified_date", "verified_date", DATE),
        ("verified_by", "verified_by", TEXT),
        ("notes", "notes", TEXT),
    ),
    rules=(not_null("measurement_id"), not_null("measurement_date", WARN)),
    comment="Clean performance measurements with calendar columns, variance against target and on-target flag.",
    derive=_measurement_measures,
)

SURVEYS = CleanTable(
    name="clean_beneficiary_satisfaction",
    raw_table=raw.SURVEYS,
    columns=(
        ("survey_id", "survey_id", KEY),
        ("entity_id", "entity_id", KEY),
        ("survey_date", "survey_date", DATE),
        ("beneficiary_id", "beneficiary_id", KEY),
        ("beneficiary_type", "beneficiary_type", TEXT),
        ("service_category", "service_category", TEXT),
        ("overall_satisfaction_score", "overall_satisfaction_score", SCORE),
        ("service_quality_score", "service_quality_score", SCORE),
        ("ease_of_access_score", "ease_of_access_score", SCORE),
        ("response_time_score", "response_time_score", SCORE),
        ("communication_score", "communication_score", SCORE),
        ("digital_experience_score", "digital_experience_score", SCORE),
        ("would_recommend_flag", "would_recommend", FLAG),
        ("additional_comments", "additional_comments", TEXT),
        ("response_channel", "response_channel", TEXT),
        ("survey_type", "survey_type", TEXT),
    ),
    rules=(not_null("survey_id"), not_null("survey_date", WARN)),
    comment="Clean beneficiary survey responses: scores clamped to 0-10, recommendation as a nullable boolean.",
    derive=_survey_measures,
)

TRAININGS = CleanTable(
    name="clean_training_programs",
    raw_table=raw.TRAININGS,
    columns=(
        ("training_id", "training_id", KEY),
        ("entity_id", "entity_id", KEY),
        ("training_name_en", "training_name_en", TEXT),
        ("training_type", "training_type", TEXT),
        ("delivery_method", "delivery_method", TEXT),
        ("start_date", "start_date", DATE),
        ("end_date", "end_date", DATE),
        ("duration_hours", "duration_hours", DOUBLE),
        ("instructor_name", "instructor_name", TEXT),
        ("trainer_organization", "trainer_organization", TEXT),
        ("participants", "number_of_participants", DOUBLE),
        ("completed", "number_completed", DOUBLE),
        ("cost_per_participant", "cost_per_participant", DOUBLE),
        ("overall_rating", "overall_rating", DOUBLE),
        ("training_category", "category", TEXT),
        ("topic_area", "topic_area", TEXT),
        ("training_status", "status", TEXT),
        ("location", "location", TEXT),
    ),
    rules=(not_null("training_id"), not_null("start_date", WARN)),
    comment="Clean training programmes with inclusive duration, completion rate and total cost.",
    derive=_training_measures,
)

CLEAN_TABLES = (ENTITIES, INDICATORS, MEASUREMENTS, SURVEYS, TRAININGS)


def clean(
    raw_df: DataFrame, table: CleanTable, observation: Observation | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Standardise raw rows and enforce the table's rules."""
    return apply_rules(standardize(raw_df, table, carry), list(table.rules), observation)


def clean_entities(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df, ENTITIES)


def clean_indicators(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df, INDICATORS)


def clean_measurements(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df, MEASUREMENTS)


def clean_surveys(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df, SURVEYS)


def clean_trainings(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df, TRAININGS)


def quality_report(raws: dict[str, DataFrame]) -> DataFrame:
    """The eight-rule report over the five raw tables (one aggregation per table)."""
    reports = [rule_report(standardize(raws[t.raw_table], t), list(t.rules), t.name) for t in CLEAN_TABLES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Jobs over the raw tables of a data folder.


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw.read_table(spark, data_dir, name)


def clean_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_entities(_raw(spark, data_dir, raw.ENTITIES))


def clean_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_indicators(_raw(spark, data_dir, raw.INDICATORS))


def clean_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_measurements(_raw(spark, data_dir, raw.MEASUREMENTS))


def clean_surveys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_surveys(_raw(spark, data_dir, raw.SURVEYS))


def clean_trainings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trainings(_raw(spark, data_dir, raw.TRAININGS))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report({name: _raw(spark, data_dir, name) for name in raw.RAW_TABLES})


__all__ = [
    "CLEAN_TABLES",
    "CleanTable",
    "DROP",
    "WARN",
    "clean",
    "standardize",
]

"""Model ("gold") layer: two type-1 dimensions and three facts.

Dimensions keep the whole newest clean version of each key (no history, keys
never deleted). Facts are clean rows widened with the *current* dimension
attributes through left lookups on natural keys; their row count always equals
the clean table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.operators.dimensional import latest_per_key, star_join
from kpiloom.plans import clean as C
from kpiloom.sources import raw

DIM_ENTITIES = "dim_public_entities"
DIM_INDICATORS = "dim_performance_indicators"
FACT_MEASUREMENTS = "fact_performance_measurements"
FACT_SURVEYS = "fact_beneficiary_satisfaction"
FACT_TRAININGS = "fact_training_programs"

COMMENTS = {
    DIM_ENTITIES: "Entity dimension: newest version of each public entity, current attributes only.",
    DIM_INDICATORS: "Indicator dimension: newest version of each performance indicator.",
    FACT_MEASUREMENTS: "Measurement fact: clean measurements with current indicator and measuring-entity attributes.",
    FACT_SURVEYS: "Satisfaction fact: clean survey responses with current entity attributes.",
    FACT_TRAININGS: "Training fact: clean training programmes with current entity attributes.",
}

STAMP = "_ingest_timestamp"


def dim_entities(clean_entities: DataFrame) -> DataFrame:
    return latest_per_key(clean_entities, "entity_id", STAMP).drop(STAMP)


def dim_indicators(clean_indicators: DataFrame) -> DataFrame:
    return latest_per_key(clean_indicators, "indicator_id", STAMP).drop(STAMP)


def fact_measurements(clean_measurements: DataFrame, dim_ind: DataFrame, dim_ent: DataFrame) -> DataFrame:
    """Joins on the *measuring* entity, not the indicator's owner.

    Dimensions are measured before joining (see ``lookup``): a dimension under
    the broadcast limit is broadcast and the fact is never shuffled."""
    return star_join(clean_measurements, [(dim_ind, "indicator_id"), (dim_ent, "entity_id")])


def fact_surveys(clean_surveys: DataFrame, dim_ent: DataFrame) -> DataFrame:
    return star_join(clean_surveys, [(dim_ent, "entity_id")])


def fact_trainings(clean_trainings: DataFrame, dim_ent: DataFrame) -> DataFrame:
    return star_join(clean_trainings, [(dim_ent, "entity_id")])


# Jobs over the raw tables of a data folder.


def _clean(spark: SparkSession, data_dir: str, table: C.CleanTable) -> DataFrame:
    return C.clean(raw.read_table(spark, data_dir, table.raw_table), table)


def dim_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_entities(_clean(spark, data_dir, C.ENTITIES))


def dim_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_indicators(_clean(spark, data_dir, C.INDICATORS))


def fact_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_measurements(
        _clean(spark, data_dir, C.MEASUREMENTS), dim_indicators_job(spark, data_dir), dim_entities_job(spark, data_dir)
    )


def fact_surveys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_surveys(_clean(spark, data_dir, C.SURVEYS), dim_entities_job(spark, data_dir))


def fact_trainings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_trainings(_clean(spark, data_dir, C.TRAININGS), dim_entities_job(spark, data_dir))

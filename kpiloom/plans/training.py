"""Training-programme analytics over clean training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.standardize import strip_white
from kpiloom.plans import _inputs as I


def summary_entity_year(trainings: DataFrame) -> DataFrame:
    rated = F.col("completed").isNotNull() & F.col("participants").isNotNull() & (F.col("participants") > 0)
    out = trainings.groupBy("entity_id", "year").agg(
        F.count(F.lit(1)).alias("programmes"),
        F.sum("participants").alias("participants"),
        F.sum("completed").alias("completed"),
        F.sum(F.when(rated, F.col("completed"))).alias("_c"),
        F.sum(F.when(rated, F.col("participants"))).alias("_p"),
        F.sum("training_days").cast("bigint").alias("training_days"),
        F.sum("total_training_cost").alias("total_cost"),
    )
    return out.select(
        "entity_id",
        "year",
        "programmes",
        "participants",
        "completed",
        F.when(F.col("_p").isNotNull(), F.col("_c") / F.col("_p")).alias("completion_rate"),
        "training_days",
        "total_cost",
    )


def cost_by_topic(trainings: DataFrame) -> DataFrame:
    t = trainings.filter(F.col("total_training_cost").isNotNull() & (F.col("participants") > 0))
    out = t.groupBy("topic_area", "delivery_method").agg(
        F.count(F.lit(1)).alias("programmes"),
        F.sum("total_training_cost").alias("total_cost"),
        F.sum("participants").alias("participants"),
        F.sum("completed").alias("completed"),
    )
    return out.select(
        "topic_area",
        "delivery_method",
        "programmes",
        "total_cost",
        "participants",
        "completed",
        (F.col("total_cost") / F.col("participants")).alias("cost_per_participant"),
        F.when(F.col("completed") != 0, F.col("total_cost") / F.col("completed")).alias("cost_per_completion"),
    )


def instructor_ratings(trainings: DataFrame) -> DataFrame:
    t = trainings.filter(F.col("instructor_name").isNotNull() & F.col("overall_rating").isNotNull())
    return t.groupBy(F.lower(strip_white("instructor_name")).alias("instructor")).agg(
        F.count(F.lit(1)).alias("programmes"),
        F.sum("participants").alias("participants"),
        F.avg("overall_rating").alias("avg_rating"),
        F.min("overall_rating").alias("min_rating"),
        F.max("overall_rating").alias("max_rating"),
    )


def training_summary_entity_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_entity_year(I.trainings(spark, data_dir))


def training_cost_by_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_by_topic(I.trainings(spark, data_dir))


def instructor_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructor_ratings(I.trainings(spark, data_dir))

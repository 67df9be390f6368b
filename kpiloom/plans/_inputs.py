"""Shared inputs of the analytic jobs: clean tables and dimensions built from the
raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.plans import clean as C
from kpiloom.plans import star
from kpiloom.sources import raw


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return raw.read_table(spark, data_dir, name)


def clean_table(spark: SparkSession, data_dir: str, table: C.CleanTable) -> DataFrame:
    return C.clean(raw.read_table(spark, data_dir, table.raw_table), table)


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, C.MEASUREMENTS)


def surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, C.SURVEYS)


def trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, C.TRAININGS)


def entity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_entities(clean_table(spark, data_dir, C.ENTITIES))


def indicator_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_indicators(clean_table(spark, data_dir, C.INDICATORS))

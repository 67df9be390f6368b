"""Storage maintenance jobs: rebalanced writes, small-file compaction, the
month-partitioned fact export and incremental dimension merges."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans import _inputs as I
from kpiloom.plans import clean as C
from kpiloom.plans import star, versions
from kpiloom.session import work_dir
from kpiloom.sinks import files
from kpiloom.sinks import tables as T


def compact_table(spark: SparkSession, name: str, root: str, target_bytes: int = files.DEFAULT_TARGET_BYTES) -> str:
    """Compact a catalog table: rewrite its current snapshot into a new folder of
    right-sized files, then switch the table to it in one step."""
    source = T.current_location(spark, name)
    dest = f"{root.rstrip('/')}/{name.replace('.', '/')}/snapshot={uuid.uuid4().hex[:12]}"
    files.compact(spark, source, dest, target_bytes)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{dest}'")
    spark.catalog.refreshTable(name)
    return dest


def compact_folder(spark: SparkSession, source: str, root: str, target_bytes: int = files.DEFAULT_TARGET_BYTES) -> str:
    """Compact a Parquet folder into a new folder under ``root``; returns its path."""
    dest = f"{root.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
    files.compact(spark, source, dest, target_bytes)
    return dest


def write_rebalanced_job(spark: SparkSession, data_dir: str, target_bytes: int = files.DEFAULT_TARGET_BYTES) -> DataFrame:
    root = work_dir(spark, "write_rebalanced")
    dest = f"{root}/{C.MEASUREMENTS.name}"
    files.write_rebalanced(spark, I.measurements(spark, data_dir), dest, f"{root}/_staging", target_bytes)
    return spark.read.parquet(dest)


def cluster_measurements_job(spark: SparkSession, data_dir: str, files_wanted: int = 64) -> DataFrame:
    """Stores the clean measurements so that readers of one entity or one month skip most files; returns them
    with the number of their file."""
    root = work_dir(spark, "cluster_measurements")
    dest = f"{root}/{C.MEASUREMENTS.name}"
    files.write_clustered(spark, I.measurements(spark, data_dir), dest, f"{root}/_staging", "entity_id", "measurement_date", files_wanted)
    return spark.read.parquet(dest)


def export_fact_by_month(spark: SparkSession, fact: DataFrame, dest: str) -> DataFrame:
    """Write the fact partitioned by yyyymm; returns rows per partition written."""
    files.export_partitioned(fact, dest, "yyyymm")
    months = fact.select(F.col("yyyymm").alias("_month")).distinct()
    written = spark.read.parquet(dest)
    written = written.join(months, written["yyyymm"].eqNullSafe(months["_month"]), "left_semi")
    return written.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("rows"))


def export_fact_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = star.fact_measurements_job(spark, data_dir)
    return export_fact_by_month(spark, fact, f"{work_dir(spark, 'export_fact_by_month')}/{star.FACT_MEASUREMENTS}")


def upsert_dim_entities_job(spark: SparkSession, data_dir: str, t1: dt.datetime = versions.DEFAULT_MERGE_T1) -> DataFrame:
    """Store the entity dimension as of t1 (with winning stamps), merge the later
    versions into a new snapshot, and return the merged dimension."""
    root = work_dir(spark, "upsert_dim_entities")
    stored, batch = versions.upsert_dim_entities(I.clean_table(spark, data_dir, C.ENTITIES), t1)
    stored.write.mode("errorifexists").parquet(f"{root}/v1")
    merged = versions.merge_latest(spark.read.parquet(f"{root}/v1"), batch, "entity_id", star.STAMP)
    merged.write.mode("errorifexists").parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").drop(star.STAMP)

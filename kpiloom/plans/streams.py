"""Streaming jobs over the raw tables of a data folder.

Each job streams one raw table (``<name>.parquet`` under ``data_dir``, or a
folder of appended deliveries) into a fresh output under the shared checkpoint
folder, runs until everything that has arrived is processed, and returns what
the stream stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans import _inputs as I
from kpiloom.plans import clean as C
from kpiloom.session import work_dir
from kpiloom.sources import ingest, raw
from kpiloom.streaming import jobs as S


def _job(spark: SparkSession, data_dir: str, table: str, name: str) -> S.StreamJob:
    root = work_dir(spark, name)
    return S.StreamJob(source=raw.stream_source(data_dir, table), output=f"{root}/out", state=f"{root}/state",
                       max_files_per_trigger=1)


def _schema(spark: SparkSession, data_dir: str, table: str):
    return raw.read_table(spark, data_dir, table).schema


def stream_clean_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.MEASUREMENTS, "stream_clean_measurements")
    S.clean(spark, job, C.MEASUREMENTS, _schema(spark, data_dir, raw.MEASUREMENTS))
    return job.result(spark)


def stream_fact_surveys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.SURVEYS, "stream_fact_surveys")
    dim_path = f"{job.output}/dim_entities"
    I.entity_dim(spark, data_dir).write.parquet(dim_path)
    S.enrich_surveys(spark, job, _schema(spark, data_dir, raw.SURVEYS), spark.read.parquet(dim_path))
    return job.result(spark)


def stream_attainment_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.MEASUREMENTS, "stream_attainment_monthly")
    S.attainment(spark, job, _schema(spark, data_dir, raw.MEASUREMENTS))
    return S.attainment_result(spark, job)


def stream_dedup_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.MEASUREMENTS, "stream_dedup_measurements")
    S.dedup(spark, job, _schema(spark, data_dir, raw.MEASUREMENTS))
    return job.result(spark)


def stream_rule_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.MEASUREMENTS, "stream_rule_counts")
    S.rule_counts(spark, job, _schema(spark, data_dir, raw.MEASUREMENTS))
    return S.rule_totals(spark, job)


def stream_upsert_dim_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir, raw.INDICATORS, "stream_upsert_dim_indicators")
    S.upsert_dimension(spark, job, _schema(spark, data_dir, raw.INDICATORS), C.INDICATORS, "indicator_id")
    return S.dimension_result(spark, job)


def ingest_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines into raw tables twice (the second run finds no
    new files), then report records and stamps per delivered file."""
    root = work_dir(spark, "ingest_incremental")
    job = ingest.FeedIngest(raw.stream_source(data_dir, raw.FEED_LINES), f"{root}/raw", f"{root}/state")
    job.run(spark)
    job.run(spark)
    frames = []
    for feed in raw.RAW_TABLES:
        t = raw.if_written(partial(job.raw_table, spark, feed))
        if t is None:
            continue
        frames.append(
            t.groupBy(F.col("_source_file").alias("file_path")).agg(
                F.count(F.lit(1)).alias("records"), F.count_distinct("_ingest_ts").alias("batches")
            ).select(F.lit(feed).alias("feed"), "file_path", "records", "batches")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

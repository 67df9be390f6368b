"""Streaming jobs over deliveries that arrive in several runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import clean as C
from kpiloom.operators.quality import rule_report
from kpiloom.plans import star
from kpiloom.sources import raw
from kpiloom.streaming import jobs as S
from tests.conftest import data_dir, spark_rows


def waves(df, n=3):
    """Split a raw table into ``n`` arrival waves by delivery stamp, oldest first."""
    stamps = sorted(r[0] for r in df.select("_ingest_ts").distinct().collect())
    cuts = [stamps[len(stamps) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col("_ingest_ts") >= lo)
        if hi is not None:
            part = part.filter(F.col("_ingest_ts") < hi)
        yield part


@pytest.fixture(scope="module")
def measurements(spark):
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    return raw.read_table(spark, path, raw.MEASUREMENTS)


def run_in_waves(spark, tmp_path, raw_df, start):
    source = str(tmp_path / "source")
    job = S.StreamJob(source=source, output=str(tmp_path / "out"), state=str(tmp_path / "state"),
                      max_files_per_trigger=2)
    for part in waves(raw_df):
        part.repartition(3).write.mode("append").parquet(source)
        start(job)  # each run stops when caught up; the next resumes from the checkpoint
    start(job)
    return job


def test_stream_clean_equals_batch(spark, tmp_path, measurements):
    job = run_in_waves(spark, tmp_path, measurements, lambda j: S.clean(spark, j, C.MEASUREMENTS, measurements.schema))
    assert spark_rows(job.result(spark)) == spark_rows(C.clean_measurements(measurements))
    per_batch = spark.read.parquet(f"{job.output}/rule_counts")
    totals = {r.rule: (r.passed, r.failed) for r in per_batch.groupBy("rule").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")).collect()}
    standardized = C.standardize(measurements, C.MEASUREMENTS)
    expected = {r.rule: (r.passed, r.failed) for r in rule_report(
        standardized, list(C.MEASUREMENTS.rules), C.MEASUREMENTS.name).collect()}
    assert totals == expected


def test_stream_dedup_passes_first_delivery(spark, tmp_path):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    schema = ("measurement_id bigint, entity_id bigint, indicator_id bigint, measurement_date date, "
              "actual_value string, _ingest_ts timestamp, _source_file string")
    d = dt.date(2024, 1, 1)
    first = [(1, 5, 9, d, "1", t1, "a"), (1, 5, 9, d, "2", t2, "b"), (None, 5, 9, d, "3", t1, "a"),
             (2, 5, 9, d, "4", t2, "b")]
    second = [(1, 5, 9, d, "5", t3, "c"), (2, 5, 9, d, "6", t3, "c"), (3, 5, 9, d, "7", t3, "c")]
    source = str(tmp_path / "source")
    job = S.StreamJob(source=source, output=str(tmp_path / "out"), state=str(tmp_path / "state"))
    df_schema = spark.createDataFrame(first, schema).schema
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        S.dedup(spark, job, df_schema)
    got = sorted((r.measurement_id, r.actual_value) for r in job.result(spark).collect())
    assert got == [(1, "1"), (2, "4"), (3, "7")]


def test_stream_upsert_dimension(spark, tmp_path):
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    indicators = raw.read_table(spark, path, raw.INDICATORS)
    job = run_in_waves(spark, tmp_path, indicators,
                       lambda j: S.upsert_dimension(spark, j, indicators.schema, C.INDICATORS, "indicator_id"))
    expected = star.dim_indicators(C.clean_indicators(indicators))
    assert spark_rows(S.dimension_result(spark, job)) == spark_rows(expected)

"""Copies that follow change feeds, and the clustered layout."""

from __future__ import annotations

from pyspark.sql import functions as F
from kpiloom.sinks import files
from tests.conftest import data_dir, spark_rows


def test_clustered_files_are_even_and_narrow(spark, tmp_path):
    # made-up rows: one key holds a third of them, some keys and days are missing
    kind = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.format_string("k%03d", F.pmod(F.xxhash64("id"), F.lit(200))))
    day = F.when(F.col("id") % 70 != 2, F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(F.hash("id"), F.lit(1800))))
    rows = spark.range(20_000).select(kind.alias("key"), day.alias("day"), "id")
    files.write_clustered(spark, rows, f"{tmp_path}/out", f"{tmp_path}/staging", "key", "day", 64)
    assert files.folder_size(spark, f"{tmp_path}/staging")[0] == 64  # no task takes a whole slice
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert spark_rows(stored.drop("file_no")) == spark_rows(rows)
    ranges = stored.groupBy("file_no").agg(
        F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("key", "day") for f in (F.min, F.max)]).collect()
    assert len(ranges) == 64 and max(r.n for r in ranges) <= 2 * 20_000 / 64
    for column in ("key", "day"):
        values = {r[0] for r in stored.select(column).filter(F.col(column).isNotNull() & (F.col("key") != "hot")).distinct().limit(40).collect()}
        for value in values:
            met = sum(r[f"min_{column}"] is not None and r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges)
            assert met <= 0.4 * 64

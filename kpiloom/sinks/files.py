"""File-level layout jobs on Parquet folders.

Sizes come from Spark's own ``binaryFile`` listing (only path and length are
read, never the content), so the jobs need no file-system client of their own.
New files always go to a new folder; nothing is overwritten while it is read.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(path, length) of the Parquet data files under one or more folders (recursively)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(file count, total bytes) of the data files under ``path``."""
    row = data_files(spark, path).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def files_for(total_bytes: int, target_bytes: int) -> int:
    """Number of files that puts each near the target: round(total / target), at least 1."""
    return max(1, int(round(total_bytes / target_bytes)))


def compact(
    spark: SparkSession, source: str, dest: str, target_bytes: int = DEFAULT_TARGET_BYTES, never_more: bool = True
) -> int:
    """Rewrite the Parquet folder ``source`` into ``dest`` as files of about ``target_bytes``.

    Rows are spread round-robin over round(total / target) partitions, so files
    are even whatever the skew of the input; rows and types are unchanged. With
    ``never_more`` the result never has more files than the source.
    Returns the number of files written.
    """
    count, total = folder_size(spark, source)
    n = files_for(total, target_bytes)
    if never_more:
        n = min(n, max(count, 1))
    spark.read.parquet(source).repartition(n).write.mode("errorifexists").parquet(dest)
    return n


def write_rebalanced(
    spark: SparkSession, df: DataFrame, dest: str, staging: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> None:
    """Write ``df`` to ``dest`` as files of similar size near ``target_bytes``.

    The rows are first written under a rebalance hint (adaptive execution splits
    skewed partitions and merges small ones), which measures the real encoded
    size; the staged files are then laid out into round(total / target) even
    files. The staging folder is separate from ``dest``.
    """
    df.hint("rebalance").write.mode("errorifexists").parquet(staging)
    compact(spark, staging, dest, target_bytes, never_more=False)


def export_partitioned(df: DataFrame, dest: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present in ``df``.

    Rows with a NULL value go to Spark's default partition. The rebalance hint on
    the partition column keeps one hot value from becoming one oversized task.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(dest)
    )


def write_clustered(spark: SparkSession, df: DataFrame, dest: str, staging: str, first: str, day: str, files: int = 64) -> None:
    """Writes ``df`` as ``files`` files of about the same size, each with a narrow range of two columns.

    Rows are cut into slices by ``first``, and each slice by the date ``day``, as in a grid: a reader
    of one value or one month meets a row or a column of it, and skips the rest by the ranges that
    Parquet keeps. A hash breaks ties, so that a value with very many rows spreads over several
    slices. Rows where both are NULL lie with the lowest values. Each file lies in a folder
    ``file_no=<n>``, so the number comes back as a column.
    """
    slices = next(n for n in range(isqrt(files), 0, -1) if files % n == 0)
    parts = files // slices
    tie = F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    when = F.coalesce(F.unix_date(day), F.lit(-(1 << 30))) + F.col("_tie")
    dealt = df.withColumn("_tie", tie).repartitionByRange(files, first, "_tie")  # a slice is the work of several tasks
    dealt.select(*df.columns, when.alias("_when"), F.floor(F.spark_partition_id() / parts).alias("_slice")).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    cuts = staged.groupBy("_slice").agg(F.percentile_approx("_when", [i / parts for i in range(1, parts)], 100_000).alias("_cuts")) if parts > 1 else (
        staged.select("_slice", F.array().cast("array<double>").alias("_cuts")).distinct())
    part = F.size(F.filter("_cuts", lambda cut: F.col("_when") > cut))
    placed = staged.join(F.broadcast(cuts), "_slice").withColumn("file_no", (F.col("_slice") * parts + part).cast("int"))  # one row a slice
    laid = placed.select(*df.columns, "file_no").repartitionById(files, "file_no").sortWithinPartitions("file_no", first, day)
    laid.write.mode("errorifexists").partitionBy("file_no").parquet(dest)

"""Exact order statistics from value histograms.

Instead of gathering every value of a group into one buffer, values are first
counted per (group, value) - a partially aggregated shuffle that collapses hot
groups in every task - and the running count is taken over the *distinct*
values of each group only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, group: list[str], value: str, out: str = "median", count: Column | None = None
) -> DataFrame:
    """Median per group (mean of the two middle values for an even count); NULL values ignored.

    ``count`` tells how often each row's value occurs, where ``df`` holds counted values.
    """
    times = F.lit(1) if count is None else count
    hist = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.sum(times).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1

    def covers(k: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))

    picked = hist.filter(covers(k1) | covers(k2)).groupBy(*group).agg(
        F.max(F.when(covers(k1), F.col(value))).alias("_v1"),
        F.max(F.when(covers(k2), F.col(value))).alias("_v2"),
        F.max("_n").alias("n"),
    )
    return picked.select(*group, "n", ((F.col("_v1") + F.col("_v2")) / 2).alias(out))

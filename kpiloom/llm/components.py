"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.text import settle


def star(pairs: DataFrame, large: bool) -> DataFrame:
    """Links the neighbours of each node, and the node itself, to the smallest of them.

    ``large`` moves the neighbours above the node, otherwise those below it.
    """
    near = pairs.union(pairs.select("b", "a")).toDF("a", "b") if large else pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(lowest, "a")
    if large:
        moved = moved.filter("b > a").select("b", "low")
    else:
        moved = moved.select("b", "low").union(lowest.select("a", "low"))
    return moved.toDF("a", "b").filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it is connected with, for every node but the smallest ones.

    ``links`` has columns ``a`` and ``b``. Rounds of large and small stars flatten every
    component, in about the logarithm of its size; each round is written to shared storage.
    """
    spark = links.sparkSession
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = settle(spark, links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while (now := state(pairs)) != before:
        before = now
        pairs = settle(spark, star(star(pairs, True), False), "stars")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))

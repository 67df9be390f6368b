"""Mix sources to target weights by Pareto order sampling.

The sources share a budget of words by weight. A source whose share is ``r`` times its
own size gives every document ``floor(r)`` whole copies. The rest is a sample of
unequal probabilities: a document of ``s`` words is included with a probability in
proportion to the square root of ``s``. Documents are ranked by their own random odds
divided by the odds of inclusion, and the first ones are taken until their words fill
the share.

The cut in that ranking is found from sums over ``BINS`` equal ranges of the rank;
only documents in the range that holds the cut are put in order. No task sees a whole
source. Random numbers come from the document itself, so reruns agree; repeated rows are
taken or left together. NULL, empty and blank texts have no words. NULL is a source of
its own, ordered last. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.text import packed, settle, table, words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the corpus, and most copies of a document.
EPOCHS, MOST_COPIES = 1.5, 2
BINS = 4096
SEED = 20240229


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and the odds' scale, one row for each source.

    Shares stop at ``MOST_COPIES`` times the source's size; what is over is shared again
    by weight. With the sources in order of the level at which they fill up, every
    prefix of full sources proposes a level for the others, and the highest one holds.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("weighted_size")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (rank % len(weights)).cast("int"))
    full = MOST_COPIES * F.col("source_size")
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = epochs * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))
    level = left / F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        totals.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "weighted_size", "target")
    )


def copies_wanted() -> Column:
    """Mean number of copies of a source's words."""
    return F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))


def order() -> Column:
    """The document's place in (0, 1) in the order of its source."""
    scale = F.try_divide("source_size", "weighted_size")
    chance = (copies_wanted() - F.floor(copies_wanted())) * F.sqrt("size") * F.coalesce(scale, F.lit(0.0))
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    draw = (F.pmod("draw", F.lit(2**52)) + 0.5) / 2**52
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return odds / (1 + odds)


def source_cuts(sized: DataFrame) -> DataFrame:
    """``source_targets`` with ``cut``: documents up to it in the order get one more copy."""
    spark = sized.sparkSession
    targets = settle(spark, source_targets(sized), "targets")
    ranked = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(targets["source"], "size", order().alias("place"))
    binned = ranked.withColumn("bin", F.floor(F.col("place") * BINS))
    by_bin = Window.partitionBy("source").orderBy("bin")
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    upto = bins.withColumn("upto", F.sum("words").over(by_bin))
    spare = F.col("target") - F.floor(copies_wanted()) * F.col("source_size")
    t, b = targets.alias("t"), upto.alias("b")
    edges = (
        b.join(t, F.col("t.source").eqNullSafe(F.col("b.source")))
        .filter((spare > 0) & (F.col("upto") > spare))
        .groupBy(F.col("t.source").alias("edge_source"))
        .agg(F.min("bin").alias("edge"), F.min_by(spare - (F.col("upto") - F.col("words")), "bin").alias("room"))
    )
    edges = settle(spark, edges, "edges")
    inside = binned.join(edges, edges["edge_source"].eqNullSafe(binned["source"]) & (edges["edge"] == binned["bin"]))
    middle = F.sum("size").over(Window.partitionBy("edge_source").orderBy("place")) - F.col("size") / 2
    last = inside.withColumn("middle", middle).filter(F.col("middle") <= F.col("room")).groupBy("edge_source").agg(F.max("place").alias("last"))
    e, k = edges.alias("e"), last.alias("k")
    cuts = e.join(k, F.col("k.edge_source").eqNullSafe(F.col("e.edge_source")), "left").select(
        F.col("e.edge_source").alias("edge_source"), F.coalesce("last", F.col("edge") / BINS).alias("cut")
    )
    joined = targets.join(cuts, cuts["edge_source"].eqNullSafe(targets["source"]), "left")
    return settle(spark, joined.select(*targets.columns, F.coalesce("cut", F.lit(1.0)).alias("cut")), "cuts")


def mix(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``_row`` (the document), its size, its source's size and target, and ``copies`` for the mix."""
    sized = docs.select(
        packed(docs),
        docs[source].alias("source"),
        F.size(words(docs[text])).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), *[docs[f"`{c}`"] for c in docs.columns]).alias("draw"),
    )
    spark = docs.sparkSession
    cuts = source_cuts(settle(spark, sized.drop("_row"), "sizes")).withColumnRenamed("source", "cut_source")
    copies = F.floor(copies_wanted()) + ((order() <= F.col("cut")) & (F.floor(copies_wanted()) < copies_wanted())).cast("long")
    return sized.join(cuts, F.col("cut_source").eqNullSafe(sized["source"])).select(
        "_row", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in the mix with their own columns and ``copies``, how often each one is to be read."""
    taken = mix(docs).filter("copies > 0")
    return taken.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


def weigh_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target and words taken for every document."""
    return mix(table(spark, data_dir, "documents").select("doc_id", "source", "text")).select(
        F.col("_row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )

"""Benchmark items that occur in documents, word for word or nearly so.

Windows as long as an item, in 5-word shingles, are compared with items. Windows
start where a shingle of the document faces an equal one of an item; an item that shares
none cannot be similar. Each window and item gets a SimHash of its shingles, in ``BLOCKS``
blocks of 16 bits. Fingerprints up to ``RADIUS`` bits apart differ by ``2 * REACH`` bits at most
in some block, so there is a value within ``REACH`` bits of both. Looking up all values
that near to each block thus finds every pair within the radius. Of those pairs, the weighted
similarity of the shingles decides: the weight of common shingles over that of the larger side,
where shingles that few items have weigh most.

A window in which four fifths of an item's shingles remain lies about 39 bits from it, and
beyond the radius in about one case of 5,000.

Documents and items that are NULL, or shorter than five words, have no shingles and no
matches; without documents or items there are none either. Repeated documents get one result
for each id. Texts are compared in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import bind, settle, table, words

SHINGLE = 5
LEAST_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, REACH = 12, 16, 2
RADIUS = BLOCKS * (2 * REACH + 1) - 1


def shingles(text: Column) -> Column:
    """Hash of each run of five words, in order."""

    def runs(h: Column) -> Column:
        whole = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE)]))
        return F.slice(whole, F.lit(1), F.greatest(F.size(h) - (SHINGLE - 1), F.lit(0)))

    return bind(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), runs)


def fingerprint(of: Column) -> Column:
    """SimHash as an array of blocks: each bit is what most shingles have there."""
    wide = lambda x: F.array(x, F.xxhash64(x), F.xxhash64(F.xxhash64(x)))
    bit = lambda h, at: F.call_function("shiftright", F.get(h, F.floor(at / 64).cast("int")), at % 64).bitwiseAND(F.lit(1).cast("long"))

    def blocks(hashes: Column) -> Column:
        ones = lambda at: F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + bit(h, at))
        value = lambda k: F.aggregate(
            F.sequence(k * BLOCK_BITS, k * BLOCK_BITS + (BLOCK_BITS - 1)), F.lit(0), lambda total, at: total * 2 + (2 * ones(at) > F.size(hashes)).cast("int")
        )
        return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), value)

    return bind(F.transform(of, wide), blocks)


def near_blocks(prints: DataFrame, name: str) -> DataFrame:
    """``name`` with every value within ``REACH`` bits of each block of its ``print``."""
    changes = F.array(*[F.lit(x) for x in range(1 << BLOCK_BITS) if x.bit_count() <= REACH])
    blocks = prints.select(name, F.posexplode("print").alias("block", "own"))
    return blocks.select(name, "block", F.explode(F.transform(changes, lambda x: x.bitwiseXOR(F.col("own")))).alias("bits"))


def weighted_items(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, its shingles in order, their weights, its total weight and its fingerprint."""
    spark = items.sparkSession
    own = items.select(items[key].alias("item"), shingles(items[text]).alias("shingles")).filter(F.size("shingles") > 0)
    own = settle(spark, own, "items")
    found = own.select("item", F.explode(F.array_distinct("shingles")).alias("shingle"))
    rarity = found.groupBy("shingle").agg(F.count("*").alias("n"))
    weights = found.join(rarity, "shingle").groupBy("item").agg(
        F.collect_list(F.struct("shingle", (1 / F.col("n")).alias("weight"))).alias("weights"), F.sum(1 / F.col("n")).alias("total")
    )
    return settle(spark, own.join(weights, "item").withColumn("print", fingerprint(F.col("shingles"))), "weighted-items")


def windows(docs: DataFrame, items: DataFrame, key: str, text: str) -> DataFrame:
    """Item-sized windows of shingles around all shingles that documents share with items."""
    spark = docs.sparkSession
    texts = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("hash"), docs[text].alias("body"))
    seeds = items.select(F.size("shingles").alias("n"), F.posexplode("shingles").alias("place", "shingle")).distinct()
    seeds = settle(spark, seeds, "seeds")
    starts = (
        texts.select("key", "hash", F.posexplode(shingles(F.col("body"))).alias("at", "shingle"))
        .join(seeds, "shingle")
        .select("key", "hash", (F.col("at") - F.col("place")).alias("start"), "n")
        .distinct()
    )
    places = starts.groupBy("key", "hash").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    places = settle(spark, places, "places").withColumnRenamed("key", "own").withColumnRenamed("hash", "own_hash")
    found = texts.join(places, F.col("key").eqNullSafe(F.col("own")) & (F.col("hash") == F.col("own_hash")))

    def cut(s: Column) -> Column:
        first = lambda p: F.greatest(p["start"], F.lit(0))
        part = lambda p: F.slice(s, first(p) + 1, F.greatest(p["start"] + p["n"] - first(p), F.lit(0)))
        return F.transform("places", lambda p: F.struct(first(p).alias("first_word"), part(p).alias("window")))

    return found.select("key", F.inline(bind(shingles(F.col("body")), cut)))


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``item_key``, similarity and first word of the best window, for each document and item that match."""
    spark = docs.sparkSession
    known = weighted_items(items, item_key, item_text)
    found = settle(spark, windows(docs, known, key, text).withColumn("content", F.xxhash64("window")), "windows")
    contents = found.groupBy("content").agg(F.first("window").alias("window"))
    prints = settle(spark, contents.select("content", fingerprint(F.col("window")).alias("print")), "prints")
    distinct = prints.select("print", F.xxhash64("print").alias("code")).distinct()
    pairs = near_blocks(distinct, "code").join(near_blocks(known, "item"), ["block", "bits"]).select("code", "item").distinct()
    apart = F.aggregate(F.zip_with("print", "item_print", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    near = pairs.join(distinct, "code").join(known.select("item", F.col("print").alias("item_print")), "item").filter(apart <= RADIUS)
    close = prints.join(near.select("print", "item"), "print").join(known.select("item", "weights", "total"), "item")
    common = F.aggregate(F.filter("weights", lambda w: F.array_contains("window", w["shingle"])), F.lit(0.0), lambda n, w: n + w["weight"])
    foreign = F.size(F.array_except("window", F.transform("weights", lambda w: w["shingle"])))
    both = found.join(close, "content").withColumn("common", common)
    scored = both.withColumn("similarity", F.col("common") / F.greatest(F.col("total"), F.col("common") + foreign))
    best = scored.filter(F.col("similarity") >= LEAST_SIMILARITY).groupBy("key", "item").agg(
        F.max("similarity").alias("similarity"), F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")).alias("first_word")
    )
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), "similarity", F.col("first_word").cast("long").alias("first_word"))


def keep_clean(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaking = settle(docs.sparkSession, leaks(docs, items, key).select(key).distinct(), "leaking")
    return docs.join(leaking, key, "left_anti").select(*docs.columns)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

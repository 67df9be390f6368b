"""Similarity join of texts on the Jaccard index of their 5-word shingles.

Texts with the same shingles are one set. Shingles are dealt into buckets by hash to
count the sets that hold them. Two sets this similar must share one of the first
shingles of each, in any order that holds for all sets. Here several orders all put the
rarest shingles first and break ties differently: a set whose first shingles occur
nowhere else has no partner, and a pair must share a first shingle under every order,
early enough for the rest to suffice, before its sets are compared.

Groups of many near copies do not make all pairs. Each set is first compared with
a leader, drawn by hash, of those that have its smallest shingle under some hash, then
with a few for each of its first shingles. Only sets that this leaves in different
components are paired by all their first shingles. Where many such sets hold a first shingle,
they share most others too, so these would pair them all. There, sets are paired by what
tells them from a common leader: two that differ much from it are similar only if they
differ from it in the same shingles.

NULL, empty and blank texts have no shingles and link with nothing; texts of one to
four words have their whole sequence as one shingle. Repeated rows are copies of each
other. A component's id ignores NULL ids, and is NULL only where all are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.components import components
from kpiloom.llm.text import settle, table
from kpiloom.llm.tokens import ORDER_VALUES, grams, mixed, pieces, words

SHINGLE = 5
#: Least Jaccard index, in percent.
SIMILAR = 80
ORDERS = 3
LEADERS = 4
LED = 16
#: Sets in different components that may hold a first shingle before they are paired by their differences.
FEW = 24
#: Shingles that one task holds at a time.
BUCKET = 1_000_000
#: Pieces of text whose shingles are packed together, which bounds a task's memory.
PACKED_PIECES = 10
LOW = np.uint64(0xFFFFFFFF)
BYTES = 4
SET_COLUMNS = "bucket int, sets binary, sizes binary, counts binary, shingles binary, frequency binary"
SET_NAMES = [c.split()[0] for c in SET_COLUMNS.split(", ")]


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of each text, in order."""
    found = words(data, bounds)
    code, at = grams(found.code, found.row, SHINGLE)
    row = found.row[at]
    n = np.bincount(found.row, minlength=len(bounds) - 1)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        first = np.searchsorted(found.row, short)
        total = n[short].astype(np.uint64)
        for k in range(SHINGLE - 1):
            has = n[short] > k
            total[has] += found.code[first[has] + k] * ORDER_VALUES[SHINGLE + k]
        code, row = np.concatenate([code, mixed(total)]), np.concatenate([row, short])
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return row[new], code[new]


def signatures(row: np.ndarray, code: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and a hash of the whole set, for each text."""
    size = np.bincount(row, minlength=rows)
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mixed(code ^ ORDER_VALUES[0]), out=sums[1:])
    end = np.cumsum(size)
    return size, mixed(sums[end] - sums[end - size] + size.astype(np.uint64))


def members(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, number of shingles and set of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in pieces(batch.column(1)):
                size, own = signatures(*shingle_sets(data, bounds), last - first)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(size), pa.array(own.view(np.int64))], ["key", "n", "set"])

    return docs.select(docs[key], docs[text]).mapInArrow(measure, f"key {dict(docs.dtypes)[key]}, n long, set long")


def by_place(numbers: np.ndarray) -> bytes:
    """Small numbers, all their lowest bytes first: the higher ones are mostly 0 and compress to nothing."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, BYTES).T.tobytes()


def from_places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(BYTES, -1).T).view(np.int32).ravel()


def deal(bucket: np.ndarray, own: np.ndarray, size: np.ndarray, shingle: np.ndarray, frequency: np.ndarray | None) -> pa.RecordBatch:
    """Packs shingles, which come grouped by set, into one row for each bucket."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    bucket, own, size, shingle = bucket[order], own[order], size[order], shingle[order]
    frequency = shingle[:0] if frequency is None else frequency[order]
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1), len(bucket)] if len(bucket) else [0]
    rows = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        starts = np.flatnonzero(np.concatenate([[True], own[a + 1 : b] != own[a : b - 1]]))
        counts = np.diff(np.append(starts, b - a))
        rows.append((int(bucket[a]), own[a:b][starts].tobytes(), by_place(size[a:b][starts]), by_place(counts), shingle[a:b].tobytes(), frequency[a:b].tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 5], strict=True)], SET_NAMES)


def gather(rows: pa.Table, kind: type) -> tuple[np.ndarray, ...]:
    """Set, size, shingle and frequency of each shingle in packed rows."""
    join = lambda name, t: np.frombuffer(b"".join(rows.column(name).to_pylist()), t)
    sizes, counts = (np.concatenate([np.zeros(0, np.int32), *map(from_places, rows.column(c).to_pylist())]) for c in ("sizes", "counts"))
    return np.repeat(join("sets", np.uint64), counts), np.repeat(sizes, counts), join("shingles", kind), join("frequency", np.uint8)


def dealt_shingles(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """The shingles of all sets in buckets by their hash; 32 bits tell those of a bucket apart."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for some in batched(pieces(batch.column(0)), PACKED_PIECES):
                parts = []
                for first, last, data, bounds in some:
                    row, code = shingle_sets(data, bounds)
                    size, own = signatures(row, code, last - first)
                    new = np.array([not (s in seen or seen.add(s)) for s in own.tolist()], bool)[row]
                    parts.append((own[row[new]], size[row[new]], code[new]))
                own, size, code = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield deal((code >> np.uint64(32)) % np.uint64(buckets), own, size, (code & LOW).astype(np.uint32), None)

    return docs.select(docs[text]).mapInArrow(spread, SET_COLUMNS)


def shared_shingles(dealt: DataFrame, buckets: int) -> DataFrame:
    """The shingles that two sets or more hold, with how many do, dealt anew by set."""

    def count(rows: pa.Table) -> pa.Table:
        own, size, shingle, _ = gather(rows, np.uint32)
        order = np.lexsort((own, shingle))
        own, size, shingle = own[order], size[order], shingle[order]
        del order
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (shingle[1:] != shingle[:-1])
        own, size, shingle = own[new], size[new], shingle[new]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])[: len(shingle)])
        n = np.diff(np.append(starts, len(shingle)))
        n = np.repeat(n, n)
        own, size, shingle, n = (x[n > 1] for x in (own, size, shingle, n))
        full = (np.uint64(rows.column("bucket")[0].as_py()) << np.uint64(32)) | shingle.astype(np.uint64)
        order = np.argsort(own, kind="stable")
        own = own[order]
        return pa.Table.from_batches([deal(own % np.uint64(buckets), own, size[order], full[order], np.minimum(n, 255).astype(np.uint8)[order])])

    return dealt.groupBy("bucket").applyInArrow(count, SET_COLUMNS)


def first_shingles(shared: DataFrame) -> DataFrame:
    """Sets that may have partners: their shingles, their first ones by each order, and their smallest ones by hash."""
    prefixes = ", ".join(f"first{k} array<long>" for k in range(ORDERS))

    def choose(rows: pa.Table) -> pa.Table:
        own, size, shingle, n = gather(rows, np.uint64)
        order = np.argsort(own, kind="stable")
        own, size, shingle, n = own[order], size[order], shingle[order], n[order]
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])) if len(own) else []
        out = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            total = int(size[a])
            least = total - -(-SIMILAR * total // 100) + 1 - (total - (b - a))
            if least <= 0:
                continue
            held = shingle[a:b]
            hashes = [mixed(held * ORDER_VALUES[k]) for k in range(max(ORDERS, LEADERS))]
            firsts = [held[np.lexsort((h, n[a:b]))[:least]].view(np.int64) for h in hashes[:ORDERS]]
            lowest = np.array([h.min() for h in hashes[:LEADERS]]).view(np.int64)
            out.append((int(own[a].view(np.int64)), total, total - (b - a), np.sort(held).tobytes(), lowest, *firsts))
        columns = list(zip(*out, strict=True)) or [()] * (5 + ORDERS)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * (1 + ORDERS)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["set", "n", "alone", "shingles", "lowest", *[f"first{k}" for k in range(ORDERS)]])

    return shared.groupBy("bucket").applyInArrow(choose, f"set long, n long, alone long, shingles binary, lowest array<long>, {prefixes}")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share a first shingle by every order and are similar enough."""
    side = lambda s: sets.select(*[F.col(c).alias(f"{c}_{s}") for c in sets.columns if c not in ("lowest", "alone")]).withColumnRenamed(f"set_{s}", s)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for k in range(ORDERS):
        both = both.filter(F.arrays_overlap(f"first{k}_a", f"first{k}_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist()
            both = np.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in zip(left, right, strict=True)], np.int64)
            union = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy() - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= SIMILAR * union))

    return both.select("a", "b", "n_a", "n_b", "shingles_a", "shingles_b").mapInArrow(verify, "a long, b long")


def apart(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """First shingles that sets of different components hold, with their sets."""
    placed = sets.join(groups, sets["set"] == groups["node"], "left").select(
        "set", "n", "alone", F.coalesce("component", "set").alias("component"), F.posexplode("first0").alias("at", "shingle")
    )
    # From its first common shingle on, a pair has no more in common than either set has left.
    placed = settle(sets.sparkSession, placed.withColumn("left", F.col("n") - F.col("alone") - F.col("at")), "first-shingles")
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
    return placed.join(several.filter("low < high").select("shingle", "holders"), "shingle")


def paired(x: DataFrame, y: DataFrame, chosen: Column) -> DataFrame:
    """Pairs of sets that share a first shingle early enough to be similar."""
    x, y = x.alias("x"), y.alias("y")
    enough = (100 + SIMILAR) * F.least("x.left", "y.left") >= SIMILAR * (F.col("x.n") + F.col("y.n"))
    close = enough & (100 * F.least("x.n", "y.n") >= SIMILAR * F.greatest("x.n", "y.n"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & close & chosen).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def pairs_with_some(held: DataFrame) -> DataFrame:
    """Pairs each set with ``LED`` others that hold one of its first shingles, drawn by hash."""
    draw = F.xxhash64("set", "shingle")
    leaders = held.groupBy("shingle", F.pmod(draw, F.lit(LED)).alias("slot")).agg(F.min_by("set", draw).alias("set"))
    return paired(held.join(leaders.drop("slot"), ["shingle", "set"]), held, F.col("x.component") != F.col("y.component"))


def pairs_by_difference(held: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets of different components that hold the same first shingle, by way of a leader for each shingle.

    Sets are similar if they differ in no more than a share of their sizes. The differences of two
    sets from the leader, less twice what both have in common, are the differences between the two.
    So they are either both similar to the leader, which is compared with every set, or have a part
    of their differences in common. With the rarest differences first, the first common one comes early.
    """
    spark = sets.sparkSession
    leaders = held.groupBy("shingle").agg(F.min_by("set", F.xxhash64("set")).alias("leader"))
    led = settle(spark, held.join(leaders, "shingle").select("leader", "set", "component").distinct(), "led")
    body = lambda s: sets.select(F.col("set").alias(f"set_{s}"), F.col("n").alias(f"n_{s}"), F.col("alone").alias(f"alone_{s}"), F.col("shingles").alias(f"shingles_{s}"))
    both = led.filter("set <> leader").join(body("a"), F.col("set") == F.col("set_a")).join(body("l"), F.col("leader") == F.col("set_l"))
    share, rest = 100 - SIMILAR, 100 + SIMILAR

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes = [], []
            columns = [batch.column(c).to_pylist() for c in ("alone_a", "alone_l", "shingles_a", "shingles_l")]
            for alone, alone_l, own, other in zip(*columns, strict=True):
                found = np.setxor1d(np.frombuffer(own, np.int64), np.frombuffer(other, np.int64), True)
                # Shingles of the leader alone are missing in all other sets; one entry stands for them.
                codes.append(np.append(found, 0) if alone_l else found)
                sizes.append(alone + alone_l + len(found))
            held = batch.select(["leader", "set", "component", "n_a", "n_l", "alone_a"])
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(sizes, pa.int64()), pa.array(codes, pa.list_(pa.int64()))], ["leader", "set", "component", "n", "n_l", "alone", "size", "codes"])

    columns = "leader long, set long, component long, n long, n_l long, alone long, size long, codes array<long>"
    differences = settle(spark, both.mapInArrow(differ, columns), "differences")
    each = differences.withColumn("code", F.explode("codes")).drop("codes")
    held_by = each.groupBy("leader", "code").agg(F.count("*").alias("sets"))
    place = F.struct(F.when(F.col("code") == 0, F.lit(2**62)).otherwise(F.col("sets")).alias("sets"), "code")
    ranked = each.join(held_by, ["leader", "code"]).groupBy("leader", "set", "component", "n", "n_l", "alone", "size").agg(F.sort_array(F.collect_list(place)).alias("order"))
    # A similar set has at least this much of the differences in common, so later ones need no look.
    least = (F.lit(rest) * F.col("size") - share * (F.col("n") + F.col("n_l"))) / (rest + share)
    placed = ranked.select("*", F.posexplode("order").alias("at", "one")).withColumn("left", F.col("size") - F.col("alone") - F.col("at"))
    found = settle(spark, placed.filter(F.col("left") >= least).select("leader", "set", "component", "n", "size", "left", "one.code"), "first-differences")
    x, y = found.alias("x"), found.alias("y")
    enough = 2 * rest * F.least("x.left", "y.left") >= rest * (F.col("x.size") + F.col("y.size")) - share * (F.col("x.n") + F.col("y.n"))
    close = enough & (100 * F.least("x.n", "y.n") >= SIMILAR * F.greatest("x.n", "y.n")) & (F.col("x.component") < F.col("y.component"))
    same = (F.col("x.leader") == F.col("y.leader")) & (F.col("x.code") == F.col("y.code"))
    pairs = x.join(y, same & close).select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    return pairs.union(led.filter("set <> leader").select("leader", "set")).distinct()


def linked_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets that link with another one."""
    spark = sets.sparkSession
    keys = sets.select("set", F.posexplode("lowest").alias("hash", "key"))
    leaders = keys.groupBy("hash", "key").agg(F.min_by("set", F.xxhash64("set", "hash", "key")).alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Pairs are written first: Spark then knows whether they are few, and does not move all sets for them.
    pairs = settle(spark, keys.join(leaders, ["hash", "key"]).filter("a <> set").select("a", F.col("set").alias("b")).distinct(), "leader-pairs")
    links = settle(spark, similar(pairs, sets), "leader-links")
    some = settle(spark, pairs_with_some(apart(sets, components(links))), "some-pairs")
    links = settle(spark, links.union(similar(some, sets)), "more-links")
    held = settle(spark, apart(sets, components(links)), "apart")
    few, many = held.filter(F.col("holders") <= FEW), held.filter(F.col("holders") > FEW)
    rest = paired(few, few, F.col("x.component") < F.col("y.component")).union(pairs_by_difference(many, sets))
    links = settle(spark, links.union(similar(settle(spark, rest.distinct(), "last-pairs"), sets)), "all-links")
    return components(links)


def join_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for every document."""
    spark = docs.sparkSession
    listed = settle(spark, members(docs, key, text), "members")
    total = listed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET
    sets = settle(spark, first_shingles(shared_shingles(dealt_shingles(docs, text, buckets), buckets)), "sets")
    groups = linked_sets(sets)
    own = listed.filter("n > 0").groupBy("set").agg(F.min("key").alias("low"))
    placed = own.join(groups, own["set"] == groups["node"], "left").select("set", "low", F.coalesce("component", "set").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = placed.join(lowest, "component").select(F.col("set").alias("own"), "component_id")
    return listed.join(ids, (listed["set"] == ids["own"]) & (listed["n"] > 0), "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that link, directly or not, with one of a smaller key.

    Rows that repeat a key are one document, and one of them stays; those without a key all stay.
    """
    spark = docs.sparkSession
    joined = settle(spark, join_texts(docs, key, text), "joined")
    copies = settle(spark, joined.filter(F.col(key) != F.col("component_id")).select(key).distinct(), "copies")
    kept = docs.join(copies, key, "left_anti").select(*docs.columns)
    repeated = settle(spark, joined.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key), "repeated")
    once = kept.join(repeated, key, "left_anti").select(*docs.columns)
    return once.union(kept.join(repeated, key, "left_semi").select(*docs.columns).dropDuplicates([key]))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return join_texts(table(spark, data_dir, "documents"))

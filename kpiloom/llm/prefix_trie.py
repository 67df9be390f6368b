"""The trie of all conversations' beginnings, and what sharing them saves.

A node stands for a distinct sequence of first turns; conversations that begin with it are
its members. Training or inference that handles a node once, not once for each member, saves
its last turn for all but one of them.

Nodes are known by a digest of their turns, chained from turn to turn. Nodes with very many
members form the crown of the trie, of at most ``CROWN`` nodes. All that hangs below one of
them, a branch, has few members and is dealt as a whole to a bucket. Each bucket, and the
crown, keeps its nodes in flat arrays, finds their slots by a minimal perfect hash of the
digests, and sums up from the deepest nodes to the highest.

Turns are ordered by number, those without one first, and equal ones by digest. NULL roles
and texts are empty. Repeated rows are turns of their own. Rows without a conversation id are
left out. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import settle, table
from kpiloom.llm.tokens import ORDER_VALUES, mixed

DIGEST = 16
ROOT = bytes(DIGEST)
#: Nodes of the crown at most, and nodes that a bucket holds besides its largest branch.
CROWN = 100_000
BUCKET = 500_000
#: Conversation ids that are written to one piece of text before hashing.
IDS = 50_000
NONE = hashlib.sha256().hexdigest()

ENTRY = "bucket int, node binary, parent binary, above long, depth long, conv long, size long, last boolean"
NODE = "bucket int, node binary, parent binary, above long, depth long, conv long, size long, n long"
SUMS = "children long, leaves long, saved long"


class Slots:
    """A minimal perfect hash of distinct digests: each has its own of as many slots as there are digests.

    Every level has twice as many places as digests left; those alone in their place stay there.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = digests, 0
        while len(left):
            place = self.place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[place]]
        self.held = np.zeros((len(digests), 2), np.uint64)
        self.held[self.find(digests, False)] = digests

    @staticmethod
    def place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        code = mixed(digests[:, 0] ^ ORDER_VALUES[level % len(ORDER_VALUES)]) + mixed(digests[:, 1] + np.uint64(level))
        return (mixed(code) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray, verify: bool = True) -> np.ndarray:
        """The slot of each digest, or -1 where the slot holds another one."""
        slot = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (alone, rank) in enumerate(self.levels):
            place = self.place(digests[open_], level, len(alone))
            found = alone[place]
            slot[open_[found]] = rank[place[found]]
            open_ = open_[~found]
        if verify:
            slot[(slot >= 0) & (self.held[slot] != digests).any(axis=1)] = -1
        return slot


def add_up(nodes: pa.Table) -> pa.Table:
    """Adds to each node what its children have, from the deepest up. Children and sums from other buckets are given."""
    digests, parents = (np.frombuffer(b"".join(nodes.column(c).to_pylist()), np.uint64).reshape(-1, 2) for c in ("node", "parent"))
    slots = Slots(digests)
    slot = slots.find(digests)
    column = lambda name: nodes.column(name).fill_null(0).to_numpy()
    conv, depth, children, leaves, saved = (np.zeros(len(slot), np.int64) for _ in range(5))
    conv[slot], depth[slot], children[slot], leaves[slot] = (column(c) for c in ("conv", "depth", "children", "leaves"))
    saved[slot] = column("saved") + (column("n") - 1) * column("size")
    parent = np.full(len(slot), -1)
    parent[slot] = np.where(column("depth") > 0, slots.find(parents), -1)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[level] += children[level] == 0
        inner = level[parent[level] >= 0]
        for sums, more in ((children, 1), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(sums, parent[inner], more)
    known = parent[slot] >= 0
    above = pa.array(np.where(known, conv[parent[slot]], column("above")), mask=~known & ~nodes.column("above").is_valid().to_numpy())
    result = {"above": above, "children": children[slot], "leaves": leaves[slot], "saved": saved[slot]}
    for name, values in result.items():
        nodes = nodes.set_column(nodes.column_names.index(name), name, pa.chunked_array([values]))
    return nodes


def turn_codes(turns: DataFrame, conversations: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """Conversation, number, digest and text bytes of every turn, and one row without digest for each conversation."""
    filled = lambda column: F.coalesce(turns[column].cast("string"), F.lit(""))
    whole = F.concat(F.octet_length(filled(role)).cast("string"), F.lit(":"), filled(role), filled(text))
    codes = turns.select(
        turns[key].cast("long").alias("conv"), turns[order].alias("turn"), F.substring(F.unhex(F.sha2(whole, 256)), 1, DIGEST).alias("code"),
        F.octet_length(filled(text)).cast("long").alias("size"),
    ).filter("conv IS NOT NULL")
    if conversations is None:
        return codes
    alone = conversations.select(conversations[key].cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
    return codes.unionByName(alone, allowMissingColumns=True)


def entries(codes: DataFrame, crown: dict[bytes, int], buckets: int) -> DataFrame:
    """One row for each conversation and node it belongs to. Nodes of the crown are in bucket -1."""
    shared = codes.sparkSession.sparkContext.broadcast(crown)
    names = [c.split()[0] for c in ENTRY.split(", ")]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = shared.value
        conv = held = None
        out: list[tuple] = []
        for batch in batches:
            for now, code, size in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
                if now != conv:
                    if held:
                        out.append((*held, True))
                    conv, held = now, (-1, ROOT, ROOT, None, 0, now, 0)
                if code is not None:
                    out.append((*held, False))
                    bucket, parent, _, _, depth, _, _ = held
                    node = hashlib.blake2b(parent + code, digest_size=DIGEST).digest()
                    above = None
                    if bucket == -1 and node not in high:
                        bucket, above = int.from_bytes(node[:6]) % buckets, high.get(parent)
                    held = (bucket, node, parent, above, depth + 1, now, size)
            yield written(out)
            out = []
        if held:
            yield written([(*held, True)])

    def written(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    ordered = codes.repartition("conv").sortWithinPartitions("conv", F.col("code").isNotNull(), "turn", "code")
    return ordered.select("conv", "code", "size").mapInArrow(follow, ENTRY)


def digests_of_ends(last: DataFrame) -> DataFrame:
    """``node`` and the digest of the ids of the conversations that end there, in order.

    Ids are written to text in many tasks; only finished text of one node meets in one task.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), IDS):
                part = batch.slice(start, IDS)
                rows = [(node, ids[0], ",".join(map(str, ids))) for node, ids in (
                    (node, [conv for _, conv in some]) for node, some in groupby(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True), lambda r: r[0])
                )]
                columns = zip(*rows, strict=True) if rows else [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.binary(), pa.int64(), pa.string()], strict=True)], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate([pa.binary(), pa.string()])], ["node", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends"])

    pieces = last.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(write, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends string")


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
    crown: int = CROWN, bucket: int = BUCKET,
) -> DataFrame:
    """All nodes of the trie, the textless root included.

    ``conversations`` lists conversations that may have no turns; they belong to the root alone.
    A node is named by its smallest member and its depth. Columns: ``conv_id``, ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes saved in its subtree) and ``ends_sha256`` (digest of the ids of
    conversations that end with it).
    """
    spark = turns.sparkSession
    codes = settle(spark, turn_codes(turns, conversations, key, order, role, text), "turn-codes")
    total, convs = codes.agg(F.count("code"), F.count_distinct("conv")).first()
    # No more nodes than this can have so many members.
    many = (total + convs) // crown + 1
    everywhere = entries(codes, {}, 1).groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("n"))
    high = everywhere.filter((F.col("n") > many) | (F.col("node") == F.lit(ROOT))).toArrow()
    listed = dict(zip(high["node"].to_pylist(), high["conv"].to_pylist(), strict=True))
    found = settle(spark, entries(codes, listed, 1 + (total + convs) // bucket), "entries")
    first = [F.min(c).alias(c) for c in ("parent", "above", "depth", "conv", "size")]
    nodes = settle(spark, found.groupBy("bucket", "node").agg(*first, F.count("*").alias("n")), "nodes")
    zero = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    low = settle(spark, nodes.filter("bucket >= 0").select("*", *zero).groupBy("bucket").applyInArrow(add_up, f"{NODE}, {SUMS}"), "branches")
    hanging = low.filter("above IS NOT NULL").join(nodes.filter("bucket < 0").select(F.col("node").alias("parent")), "parent", "left_semi")
    given = hanging.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    top = nodes.filter("bucket < 0").join(given, "node", "left").select(low.columns).groupBy("bucket").applyInArrow(add_up, f"{NODE}, {SUMS}")
    return low.union(top).join(digests_of_ends(found.filter("last").select("node", "conv")), "node", "left").select(
        F.col("conv").alias(key), "depth", F.col("above").alias(f"parent_{key}"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NONE)).alias("ends_sha256"),
    )


def trie_of_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations of a data folder."""
    return prefix_nodes(table(spark, data_dir, "conversations"))

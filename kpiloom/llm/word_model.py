"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are sequences of words. A state is kept only if the words after it differ
enough from those after its shorter suffix, which must itself be kept; states grow longer
for as long as one passes this test and all of one length together bring ``LEVEL_GAIN`` for each
token of the corpus, since each length takes a pass over all texts. The gain asked for rises
with the length, as longer states cost more to describe. A word is scored in the longest state that the words
before it end in; words not counted there take their probability from the next shorter state,
down to the smoothed share of the word alone.

Counts cover all training documents. A state must occur ``LEAST_STATE`` times and a word after
it ``LEAST_COUNT`` times to enter the tree, so the tree grows with the corpus. It is kept as a
table, by hash of the sequence. Each sequence has one value: what it adds to the
log-probability of the word that ends it over the next shorter state, and what every
uncounted word after it gains. A text's gain is the sum over all sequences in it. What makes
up ``TASK_SHARE`` of all tokens travels with the tasks; everything else is looked up by
a join, for which a filter of fixed size passes over most sequences that are not in the tree.

Sequences are counted in buckets by state, packed. A state that makes up ``HOT_SHARE`` of all
tokens is spread over all buckets.

NULL, empty and blank texts consist of the end token alone. Documents without an id
train. Without any training document every token is unknown. Repeated rows are scored
one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import settle, table
from kpiloom.llm.tokens import ORDER_VALUES, find, mixed, pieces, words

LEAST_STATE = 8
LEAST_COUNT = 3
TASK_SHARE = 2.5e-7
HOT_SHARE = 1e-4
#: Log-likelihood gain, in nats, that a state must bring over its suffix for each of its words.
LEAST_GAIN = 20.0
#: The same for all states of one length together, for each token; below it, no longer ones are tried.
LEVEL_GAIN = 1e-3
#: Weight of the shorter state, in tokens, when a state's counts are smoothed.
PRIOR = 5.0
#: Pieces of text counted together in a task.
COUNTED_PIECES = 8
#: Tokens of the corpus for each bucket of sequences.
BUCKET = 2_000_000
#: Bits of a hash that choose one of the filter's 64-bit cells.
CELL_BITS = 21
#: Leading bits of a hash that lead to its place in the tree.
FIRST_BITS = 21
END = np.uint64(0x1D8AF066)
PACKED = "bucket int, states binary, runs binary, tails binary, counts binary"
COUNTED = "code long, state long, tail long, n long, total long"


class Tree(NamedTuple):
    """Numbers of tokens and different tokens, and the part of the tree that travels with the tasks.

    ``code`` holds hashes of frequent words and sequences, sorted, and ``first`` where those
    with the same leading bits begin. ``count`` is 0 for
    sequences. ``rest`` is the filter of all others. No sequence has over ``longest`` words.
    """

    tokens: int
    distinct: int
    code: np.ndarray
    first: np.ndarray
    count: np.ndarray
    value: np.ndarray
    rest: np.ndarray
    longest: int

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in ``code``, or -1."""
        out = np.full(len(keys), -1)
        left, at = np.arange(len(keys)), self.first[keys >> np.uint64(64 - FIRST_BITS)]
        while len(left):
            inside = at < len(self.code)
            left, at = left[inside], at[inside]
            here, wanted = self.code[at], keys[left]
            found = here == wanted
            out[left[found]] = at[found]
            on = here < wanted
            left, at = left[on], at[on] + 1
        return out


def code_filter(codes: DataFrame) -> np.ndarray:
    """A bit for each code; other codes may share it, so it can only rule codes out."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("code").bitwiseAND(F.lit(63)).cast("int"))
    cells = codes.groupBy(F.shiftrightunsigned("code", 64 - CELL_BITS).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.uint64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return out


def may_have(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return (codes[code >> np.uint64(64 - CELL_BITS)] >> (code & np.uint64(63))) & np.uint64(1) > 0


def token_stream(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of a piece, token hashes with an end for each row, and their rows."""
    for first, last, data, bounds in pieces(column):
        found = words(data, bounds)
        code = np.full(len(found.code) + last - first, END, np.uint64)
        code[np.arange(len(found.code)) + found.row] = found.code
        yield first, last, code, np.repeat(np.arange(last - first), np.bincount(found.row, minlength=last - first) + 1)


def joined(state: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hash of a sequence, from those of all but its last and of all but its first word."""
    return mixed(state * ORDER_VALUES[0] + tail * ORDER_VALUES[1])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in batched(token_stream(batch.column(0)), COUNTED_PIECES):
                code, n = np.unique(np.concatenate([code for _, _, code, _ in some]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def candidates(code: np.ndarray, row: np.ndarray, length: int, heads: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States of ``length`` words and the sequences that end one word later, without the states' first words.

    ``heads`` filters the first two words of a state (or its only one), ``tails`` what remains without the first.
    """
    head = code
    for n in range(1, length):
        code = joined(code[:-1], code[1:])
        head = code if n == 1 else head
    last = max(len(row) - length, 0)
    start = np.flatnonzero(row[:last] == row[length:])
    start = start[may_have(tails, code[start + 1])]
    start = start[may_have(heads, head[start])]
    return code[start], code[start + 1]


def packed_counts(state: np.ndarray, tail: np.ndarray, buckets: int, hot: np.ndarray) -> pa.RecordBatch:
    """Counts of sequences, one row for each bucket."""
    code, first, n = np.unique(joined(state, tail), return_index=True, return_counts=True)
    state, tail = state[first], tail[first]
    place = (np.where(find(hot, state) >= 0, code, state) >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((state, place))
    place, state, tail, n = place[order], state[order], tail[order], n[order].astype(np.uint32)
    cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(place) else []
    rows = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        starts = np.flatnonzero(np.append(True, state[a + 1 : b] != state[a : b - 1]))
        runs = np.diff(np.append(starts, b - a)).astype(np.uint32)
        rows.append((int(place[a]), state[a:b][starts].tobytes(), runs.tobytes(), tail[a:b].tobytes(), n[a:b].tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 4], strict=True)], [c.split()[0] for c in PACKED.split(", ")])


def sequence_counts(texts: DataFrame, length: int, heads: np.ndarray, tails: np.ndarray, hot: np.ndarray, buckets: int) -> DataFrame:
    """The words after each state of ``length`` words, counted.

    ``total`` says how often the state occurs. Those of ``hot`` states are spread over buckets, so their
    totals are parts in rows without ``tail``.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in batched(token_stream(batch.column(0)), COUNTED_PIECES):
                found = [candidates(code, row, length, heads, tails) for _, _, code, row in some]
                yield packed_counts(*(np.concatenate(x) for x in zip(*found, strict=True)), buckets, hot)

    def total(rows: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        state, tail, n = np.repeat(join("states", np.uint64), join("runs", np.uint32)), join("tails", np.uint64), join("counts", np.uint32)
        code, first, which = np.unique(joined(state, tail), return_index=True, return_inverse=True)
        n = np.bincount(which, n).astype(np.int64)
        state, tail = state[first], tail[first]
        states, which = np.unique(state, return_inverse=True)
        totals = np.bincount(which, n).astype(np.int64)
        split = find(hot, states) >= 0
        keep = (n >= LEAST_COUNT) & ((totals >= LEAST_STATE) | split)[which]
        words_after = [code[keep], state[keep], tail[keep], n[keep], pa.array(totals[which[keep]], mask=split[which[keep]])]
        parts = [None, states[split], None, None, totals[split]]
        column = lambda x, size: pa.nulls(size, pa.int64()) if x is None else x if isinstance(x, pa.Array) else pa.array(x.view(np.int64))
        both = [pa.chunked_array([column(a, int(keep.sum())), column(b, int(split.sum()))]) for a, b in zip(words_after, parts, strict=True)]
        return pa.table(both, [c.split()[0] for c in COUNTED.split(", ")])

    return texts.mapInArrow(spread, PACKED).groupBy("bucket").applyInArrow(total, COUNTED)


def with_totals(found: DataFrame) -> DataFrame:
    """Adds up the totals of the states that are spread over buckets: at most one in ``HOT_SHARE``, so they fit every task."""
    hot = found.filter("tail IS NULL").groupBy("state").agg(F.sum("total").alias("hot_total"))
    rows = found.filter("tail IS NOT NULL").join(F.broadcast(hot), "state", "left")
    return rows.withColumn("total", F.coalesce("total", "hot_total")).drop("hot_total").filter(F.col("total") >= LEAST_STATE)


def compared(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """The counted sequences with the probability of their last word in the state, ``here``, and in its suffix, ``before``."""
    tails = shorter.select(F.col("code").alias("tail"), "share", F.col("ratio").alias("old"))
    rows = found.join(tails, "tail").withColumn("before", F.col("share") * F.exp("old"))
    return rows.withColumn("here", (F.col("n") + PRIOR * F.col("before")) / (F.col("total") + PRIOR))


def kept_states(found: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """States whose next words differ enough from those of their suffix: ``total``, ``gain`` in all, and ``rest``, what uncounted words gain."""
    left = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-9))
    states = compared(with_totals(found), shorter).groupBy("state").agg(
        F.first("total").alias("total"),
        F.log(left("here") / left("before")).alias("rest"),
        F.sum("n").alias("seen"),
        F.sum(F.col("n") * F.log(F.col("here") / F.col("before"))).alias("gain"),
    )
    gain = F.col("gain") + F.greatest(F.col("total") - F.col("seen"), F.lit(0)) * F.col("rest")
    return states.filter(gain >= LEAST_GAIN * length).select("state", "total", "rest", gain.alias("gain"))


def judged(found: DataFrame, shorter: DataFrame, kept: DataFrame) -> DataFrame:
    """The sequences of kept states with what they add.

    Of each sequence's last word, ``share`` is its share of all tokens and ``ratio`` the
    log of its probability in the state over that share.
    """
    new = F.log(F.col("here") / F.col("share"))
    return compared(found.drop("total").join(kept, "state"), shorter).select("code", "n", "share", new.alias("ratio"), (new - F.col("old") - F.col("rest")).alias("value"))


def learn(texts: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree's frequent part, and the rest as a table of ``code``, ``c`` (count of a word) and ``value``."""
    spark = texts.sparkSession
    counts = settle(spark, word_counts(texts), "token-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    share = (F.col("n") + 0.5) / F.lit(size.tokens + 0.5 * (size.distinct + 1))
    shorter = counts.filter(F.col("n") >= LEAST_COUNT).select("code", "n", share.alias("share"), F.lit(0.0).alias("ratio"))
    parts = counts.select("code", "n", F.col("n").alias("c"), F.lit(0.0).alias("value"))
    buckets = 1 + size.tokens // BUCKET
    found, heads, length, gain = counts, None, 0, math.inf
    while gain > LEVEL_GAIN * size.tokens:
        length += 1
        if length <= 2:
            heads = code_filter(found.filter(F.col("code").isNotNull() & (F.col("n") >= LEAST_STATE)))
        hot = found.filter(F.col("code").isNotNull() & (F.col("n") >= F.lit(HOT_SHARE * size.tokens))).select("code").toArrow()
        hot = np.sort(hot.column("code").to_numpy().view(np.uint64))
        found = settle(spark, sequence_counts(texts, length, heads, code_filter(shorter), hot, buckets), f"sequences-{length}")
        kept = settle(spark, kept_states(found, shorter, length), f"states-{length}")
        gain = kept.agg(F.coalesce(F.sum("gain"), F.lit(0.0))).first()[0]
        shorter = settle(spark, judged(found, shorter, kept), f"judged-{length}")
        for some in (shorter.select("code", "n", "value"), kept.select("state", "total", "rest")):
            parts = parts.union(some.toDF("code", "n", "value").select("code", "n", F.lit(0).cast("long"), "value"))
    entries = parts.groupBy("code").agg(F.max("n").alias("n"), F.sum("c").alias("c"), F.sum("value").alias("value"))
    entries = settle(spark, entries, "tree")
    frequent = F.col("n") >= F.lit(float(TASK_SHARE * size.tokens))
    top = entries.filter(frequent).select("code", "c", "value").toArrow()
    code, count, value = (top.column(c).to_numpy() for c in top.column_names)
    order = np.argsort(code.view(np.uint64))
    rest = entries.filter(~frequent).select("code", "c", "value")
    in_rest = code_filter(rest.filter(F.col("c") == 0))
    code = code.view(np.uint64)[order]
    cells = np.bincount((code >> np.uint64(64 - FIRST_BITS)).astype(np.int64), minlength=1 << FIRST_BITS)
    first = (np.cumsum(cells) - cells).astype(np.int32)
    return Tree(size.tokens, size.distinct, code, first, count[order], value[order], in_rest, length + 1), rest


SCORE_COLUMNS = "line long, code long, n int, doc_id {id}, held_out boolean, n_tokens long, n_known long, logs double, gain double"


def score(docs: DataFrame, tree: Tree, rest: DataFrame) -> DataFrame:
    """Scores of ``doc_id``, ``held_out`` and ``text`` rows.

    One row for each text carries what the frequent words and sequences give. One row for
    each other word (``n`` times in the text) or sequence (``n`` is 0) is joined with its count and
    value. Their sums are the scores.
    """
    names = [c.split()[0] for c in SCORE_COLUMNS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), None, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, last, code, row in token_stream(batch.column(2)):
                n = last - first
                at = tree.find(code)
                seen = at >= 0
                logs = np.log10(tree.count[at[seen]] + 0.5)
                gain = np.bincount(row[seen], tree.value[at[seen]], n).astype(float)
                own = np.arange(line, line + n)
                rare, times = np.unique(np.stack([row[~seen].astype(np.uint64), code[~seen]]), axis=1, return_counts=True)
                where, codes = [rare[0].astype(np.int64)], [rare[1]]
                whole, in_tree = code, np.ones(len(code), bool)
                for length in range(2, tree.longest + 1):
                    whole = joined(whole[:-1], whole[1:])
                    start = np.flatnonzero((in_tree[:-1] | in_tree[1:]) & (row[: len(whole)] == row[length - 1 :]))
                    if not len(start):
                        break
                    at = tree.find(whole[start])
                    gain = gain + np.bincount(row[start[at >= 0]], tree.value[at[at >= 0]], n)
                    other = start[(at < 0) & may_have(tree.rest, whole[start])]
                    in_tree = np.zeros(len(whole), bool)
                    in_tree[start[at >= 0]] = in_tree[other] = True
                    where.append(row[other])
                    codes.append(whole[other])
                where, codes = np.concatenate(where), np.concatenate(codes)
                as_word = np.zeros(len(where), np.int64)
                as_word[: len(times)] = times
                logs = np.bincount(row[seen], logs, n).astype(float)
                of_text = [own, mixed(own.astype(np.uint64)).view(np.int64), None, batch.column(0)[first:last], batch.column(1)[first:last], np.bincount(row, minlength=n), np.bincount(row[seen], minlength=n), logs, gain]
                of_word = [own[where], codes.view(np.int64), as_word, *[None] * 6]
                for columns, size in ((of_text, n), (of_word, len(where))):
                    filled = zip(columns, [k or batch.column(0).type for k in kinds], strict=True)
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.nulls(size, k) if c is None else pa.array(c, k) for c, k in filled], names)
                line += n

    rows = docs.select("doc_id", "held_out", "text").mapInArrow(parts, SCORE_COLUMNS.format(id=dict(docs.dtypes)["doc_id"]))
    seen = F.coalesce(F.col("c"), F.lit(0))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    sums = rows.join(rest, "code", "left").groupBy("line").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + total(F.when(seen > 0, F.col("n")))).alias("n_known"),
        (F.sum("logs") + total(F.col("n") * F.log10(seen + 0.5))).alias("logs"),
        (F.sum("gain") + total(F.when(F.col("n").isNotNull(), F.greatest("n", F.lit(1)) * F.col("value")))).alias("gain"),
    )
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(tree.tokens + 0.5 * (tree.distinct + 1)))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain") / math.log(10)).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    tree, rest = learn(docs.filter(~F.col("held_out")).select("text"))
    return score(docs, tree, rest)

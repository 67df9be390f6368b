"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text into tokens. The ends that both have in common cut
it into groups; within a group, an A token and a B token are linked where their bytes
overlap. Counted over all texts, links tell which tokens of one vocabulary stand for which
of the other, for example to carry embeddings over.

Token ends are looked up in one dictionary for each side; the sorted keys that both hold
are the cuts. NULL and empty texts, and texts that a tokenizer does not give back byte by
byte, have no tokens: their numbers are 0 and their groups an empty string. Repeated rows
each count. An empty table gives an empty result. Columns besides key and text are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import settle, table

#: Where a byte-level vocabulary splits texts before it merges bytes.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Linked id pairs whose counts every task keeps in memory, at 16 bytes each. Those of rarer pairs are joined.
COMMON_PAIRS = 1 << 21
#: Texts handled at once, and pairs that a task counts before it passes them on.
ROWS = 256
HELD_PAIRS = 1 << 20


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of a text after one space; ``tokens`` holds the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself where it prints, else from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary from its JSON file, whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"]}
    characters = byte_characters()
    ranks = {bytes(characters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (1 + max([*ranks.values(), *special]))
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens)


def pieces(path: str) -> Tokenizer:
    """A SentencePiece model, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    name = model.id_to_piece
    tokens = [bytes([int(name(i)[3:-1], 16)]) if model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    return Tokenizer(lambda text: model.encode(text, num_threads=1), tokens)


class Aligned(NamedTuple):
    """Ids in order, the number of tokens of each side up to each common end, and the ids of each link."""

    a: np.ndarray
    b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def align(a: list[int], b: list[int], lengths_a: np.ndarray, lengths_b: np.ndarray) -> Aligned:
    """Aligns the ids of one text, whose tokens have these lengths in bytes."""
    ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
    ends_a, ends_b = np.cumsum(lengths_a[ids_a]), np.cumsum(lengths_b[ids_b])
    index_a, index_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (ends_a, ends_b))
    common = sorted(index_a.keys() & index_b.keys())
    cuts_a, cuts_b = (np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (index_a, index_b))
    # Each stretch between successive ends, of either side, lies in one token of each: one link.
    stretches = np.union1d(ends_a, ends_b)
    return Aligned(ids_a, ids_b, cuts_a, cuts_b, ids_a[np.searchsorted(ends_a, stretches)], ids_b[np.searchsorted(ends_b, stretches)])


class GroupWriter:
    """Writes aligned ids as ``a1,a2|b1;a3|b2,b3``: decimal ids, a bar between the sides, semicolons between groups."""

    def __init__(self, size_a: int, size_b: int) -> None:
        written = [b"%d%c" % (i, mark) for size, marks in ((size_a, b",|"), (size_b, b",;")) for mark in marks for i in range(size)]
        self.written = np.array(written, object)
        self.size_a, self.size_b = size_a, size_b

    def write(self, x: Aligned) -> bytes:
        last_a, last_b = (np.zeros(len(ids), np.int64) for ids in (x.a, x.b))
        last_a[x.cuts_a - 1] = last_b[x.cuts_b - 1] = 1
        before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        out = np.empty(len(x.a) + len(x.b), np.int64)
        out[np.arange(len(x.a)) + np.append(0, x.cuts_b)[before_a]] = x.a + last_a * self.size_a
        out[np.arange(len(x.b)) + x.cuts_a[before_b]] = 2 * self.size_a + x.b + last_b * self.size_b
        return b"".join(self.written[out].tolist())[:-1]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def aligned_texts(docs: DataFrame, key: str, text: str, path_a: str, path_b: str) -> DataFrame:
    """Per row the numbers of tokens, groups and links, the digest of its groups, and its distinct linked id pairs."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_level(path_a), pieces(path_b)
        lengths = [np.array([len(t) for t in side.tokens]) for side in (one, other)]
        writer = GroupWriter(len(one.tokens), len(other.tokens))

        def row(value: str | None) -> tuple:
            if value:
                a, b = one.encode(value), other.encode(value)
                plain = b" " + value.encode()
                if plain == b"".join(map(one.tokens.__getitem__, a)) == b"".join(map(other.tokens.__getitem__, b)):
                    found = align(a, b, *lengths)
                    pairs, times = np.unique(found.linked_a * len(other.tokens) + found.linked_b, return_counts=True)
                    digest = hashlib.sha256(writer.write(found)).hexdigest()
                    return len(a), len(b), len(found.cuts_a), len(found.linked_a), digest, pairs.astype(np.uint32).tobytes(), times.astype(np.uint32).tobytes()
            return 0, 0, 0, 0, "", b"", b""

        kinds = [*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                columns = zip(*map(row, part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["key", *[c.split()[0] for c in ALIGNED.split(", ")]])

    return docs.select(docs[key], docs[text]).mapInArrow(measure, f"key {dict(docs.dtypes)[key]}, {ALIGNED}")


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row within the batch, pair and times of all linked pairs."""
    held = batch.column("pairs").to_pylist()
    pairs, times = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (held, batch.column("times").to_pylist()))
    return np.repeat(np.arange(len(batch)), [len(x) // 4 for x in held]), pairs, times


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and the number of links that hold it, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                _, pairs, times = unpacked(batch.slice(start, ROWS))
                pairs, at = np.unique(np.concatenate([held[0], pairs]), return_inverse=True)
                held = np.stack([pairs, np.bincount(at, np.concatenate([held[1], times]), len(pairs)).astype(np.int64)])
                if len(pairs) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "n"])
                    held = held[:, :0]
        yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "n"])

    return aligned.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def common_from(counts: DataFrame, most: int) -> int:
    """The least power of 2 that no more than ``most`` pairs reach in number."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    power, held = 62, 0
    for size in sorted(sizes, reverse=True):
        held += size["count"]
        if held > most:
            break
        power = size["power"]
    return 2**power


def align_texts(
    docs: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """How two tokenizers cut each text, and how usual the links between their tokens are.

    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the commonest one of its B id over all texts), ``count_sum`` (of the counts of all links'
    pairs) and ``groups_sha256`` (digest of the groups, see ``GroupWriter``).
    """
    spark = docs.sparkSession
    numbered = aligned_texts(docs, key, text, byte_level_path, pieces_path).withColumn("row", F.monotonically_increasing_id())
    aligned = settle(spark, numbered, "aligned")
    size_b = sentencepiece.SentencePieceProcessor(model_file=pieces_path).vocab_size()
    b = F.pmod("pair", F.lit(size_b))
    counts = settle(spark, pair_counts(aligned), "pair-counts")
    # One row for each B id: as many as the vocabulary has.
    best = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    most = np.zeros(size_b, np.int64)
    for id_b, n in best.collect():
        most[id_b] = n
    least = common_from(counts, common_pairs)
    common = counts.filter(F.col("n") >= least).toArrow()
    order = np.argsort(common["pair"].to_numpy())
    shared = spark.sparkContext.broadcast((common["pair"].to_numpy()[order], common["n"].to_numpy()[order], most))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, top = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                row, pairs, times = unpacked(part)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                n = np.where(known[at] == pairs, number[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
                total, usual = np.zeros((2, len(part)), np.int64)
                np.add.at(total, row, n * times)
                np.add.at(usual, row, times * ((n > 0) & (n == top[pairs % size_b])))
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in range(6)], pa.array(usual), pa.array(total), part.column("row")], names)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value[0]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                row, pairs, times = unpacked(part)
                left = ~np.isin(pairs, known)
                yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(row[left])), pa.array(pairs[left]), pa.array(times[left])], ["row", "pair", "times"])

    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "row"]
    columns = f"key {dict(docs.dtypes)[key]}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, row long"
    weighed = aligned.select("key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "row").mapInArrow(weigh, columns)
    top = best.withColumnRenamed("b", "top_b")
    rest = counts.filter(F.col("n") < least).join(top, b == F.col("top_b")).select("pair", "n", (F.col("n") == F.col("most")).alias("top"))
    more = (
        aligned.select("pairs", "times", "row").mapInArrow(rare, "row long, pair long, times long").join(rest, "pair")
        .groupBy("row").agg(F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    return weighed.join(more, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns a byte-level and a SentencePiece vocabulary over all documents.

    Their files lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names, on every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_texts(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")

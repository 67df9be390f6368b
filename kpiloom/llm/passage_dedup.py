"""Removal of passages that an earlier document has too, byte by byte.

A byte goes if it lies in ``LENGTH`` bytes that also occur in a document with a smaller
id. Every window of that length has an anchor, the smallest hash among the ``GRAM``-byte
strings in it, so equal windows have equal anchors. Neighbouring windows with one
anchor form a context.

Contexts are dealt into buckets by anchor. Anchors of a single document drop out. A
context that an earlier document has in full goes as a whole. Where earlier documents
have the anchor in other surroundings, one copy of each context enters a run-length
compressed Burrows-Wheeler index, and matching statistics over it tell which of its
windows are older. Only contexts of such contested anchors are ever indexed.

Matches never cross documents. NULL and empty texts have no bytes and stay as they
are, as do texts without an id. Rows that share an id do not affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.run_index import RunIndex
from kpiloom.llm.text import settle, table
from kpiloom.llm.tokens import BASE, BYTE_VALUES, mixed, pieces, powers

LENGTH, GRAM = 50, 20
#: Bytes of text for each bucket of anchors.
BUCKET = 16_000_000
#: Indexes for each bucket, so that one fits into the processor's cache and a task's memory.
INDEXES = 4
#: Pieces of text whose contexts are packed together.
PACKED_PIECES = 12
LOW = np.uint64(0xFFFFFFFF)
#: What is known of each context: its document, start and length there, anchor and hash.
CONTEXT = np.dtype([("id", "<i8"), ("text", "<i8"), ("start", "<i4"), ("size", "<i4"), ("anchor", "<u4"), ("hash", "<u4")])
SPANS = "id long, text long, gone binary, asked binary"
ASKED = np.dtype([("start", "<i4"), ("size", "<i4"), ("anchor", "<u4"), ("bucket", "<i4")])


def contexts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, length, anchor and hash of every context."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(np.uint64(pow(int(BASE), -1, 2**64)), len(data) + 1)
    whole = lambda start, end: mixed((sums[end] - sums[start]) * inverse[start])
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    gram = whole(at, at + GRAM)
    lowest = (gram & ~LOW) | at.astype(np.uint64)
    width, want = 1, LENGTH - GRAM + 1
    while width < want:
        step = min(width, want - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    inside = np.zeros(len(data) + 1, np.int64)
    full = np.diff(bounds) >= LENGTH
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, bounds[1:][full] - LENGTH + 1, -1)
    window = np.flatnonzero(np.cumsum(inside)[: len(lowest)] > 0)
    anchor = (lowest[window] & LOW).astype(np.int64)
    new = np.ones(len(window) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    cuts = np.flatnonzero(new)
    start, end = window[cuts[:-1]], window[cuts[1:] - 1] + LENGTH
    return np.searchsorted(bounds, start, "right") - 1, start, end - start, gram[anchor[cuts[:-1]]], whole(start, end)


def packed_by(bucket: np.ndarray, *columns: np.ndarray) -> list[tuple[int, list[bytes]]]:
    """The columns' bytes for each bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
    columns = [c[order] for c in columns]
    return [(int(bucket[a]), [c[a:b].tobytes() for c in columns]) for a, b in zip(cuts, cuts[1:], strict=False)]


def column_bytes(of: np.ndarray) -> list[np.ndarray]:
    """Fields of a record array as columns, which compress better than records."""
    return [np.ascontiguousarray(of[name]) for name in of.dtype.names]


def records(rows: pa.Table, kind: np.dtype) -> np.ndarray:
    columns = [np.frombuffer(b"".join(rows.column(name).to_pylist()), kind[name]) for name in kind.names]
    out = np.empty(len(columns[0]), kind)
    for name, values in zip(kind.names, columns, strict=True):
        out[name] = values
    return out


def batch_of(rows: list[tuple[int, list[bytes]]], kind: np.dtype) -> pa.RecordBatch:
    columns = list(zip(*[b for _, b in rows], strict=True)) or [()] * len(kind.names)
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], ["bucket", *kind.names])


def columns_of(kind: np.dtype) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in kind.names)


def dealt_contexts(texts: DataFrame, buckets: int) -> DataFrame:
    """All contexts in buckets by anchor."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, text = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for some in batched(pieces(batch.column(2)), PACKED_PIECES):
                parts, high = [], []
                for first, _, data, bounds in some:
                    row, start, size, anchor, whole = contexts(data, bounds)
                    part = np.empty(len(row), CONTEXT)
                    part["id"], part["text"], part["start"], part["size"] = key[first + row], text[first + row], start - bounds[row], size
                    part["anchor"], part["hash"] = anchor & LOW, whole & LOW
                    parts.append(part)
                    high.append(((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64))
                yield batch_of(packed_by(np.concatenate(high), *column_bytes(np.concatenate(parts))), CONTEXT)

    return texts.mapInArrow(deal, columns_of(CONTEXT))


#: A context with what happens to it: ``bucket`` -1 if it goes, else the bucket to index it in.
VERDICT = np.dtype([("id", "<i8"), ("text", "<i8"), ("start", "<i4"), ("size", "<i4"), ("anchor", "<u4"), ("to", "<i4")])


def judged_contexts(dealt: DataFrame, buckets: int) -> DataFrame:
    """Contexts that go, and those to index, dealt anew by document."""

    def judge(rows: pa.Table) -> pa.Table:
        found = records(rows, CONTEXT)
        found = found[np.lexsort((found["id"], found["hash"], found["anchor"]))]
        anchor, whole, key = found["anchor"], found["hash"], found["id"]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], whole[1:] != whole[:-1]])
        heads, anchors = np.flatnonzero(new), np.flatnonzero(new_anchor)
        oldest = key[heads][np.cumsum(new) - 1]
        group = np.cumsum(new_anchor) - 1
        shared = (np.minimum.reduceat(key, anchors) < np.maximum.reduceat(key, anchors))[group]
        contested = shared & (np.add.reduceat(new.astype(np.int64), anchors) > 1)[group]
        gone = key > oldest
        kept = found[gone | contested]
        out = np.empty(len(kept), VERDICT)
        for name in ("id", "text", "start", "size", "anchor"):
            out[name] = kept[name]
        index = rows.column("bucket")[0].as_py() * INDEXES + (anchor % INDEXES).astype(np.int64)
        out["to"] = np.where(gone, -1, index)[gone | contested]
        target = (mixed(out["id"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        return pa.Table.from_batches([batch_of(packed_by(target, *column_bytes(out)), VERDICT)])

    return dealt.groupBy("bucket").applyInArrow(judge, columns_of(VERDICT))


def merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Maximal runs covered by spans, as rows of start and end."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])) if len(start) else np.zeros(0, np.int64)
    return np.stack([start[new], np.append(end[new[1:] - 1], end[-1:])], axis=1).astype(np.int32) if len(new) else np.zeros((0, 2), np.int32)


def marked_texts(judged: DataFrame) -> DataFrame:
    """For each text: runs that go, and contexts asked for by the index."""

    def gather(rows: pa.Table) -> pa.Table:
        found = records(rows, VERDICT)
        found = found[np.lexsort((found["text"], found["id"]))]
        cuts = np.flatnonzero(np.concatenate([[True], (found["id"][1:] != found["id"][:-1]) | (found["text"][1:] != found["text"][:-1]), [True]])) if len(found) else []
        out = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            own = found[a:b]
            gone, left = own[own["to"] < 0], own[own["to"] >= 0]
            asked = np.empty(len(left), ASKED)
            asked["start"], asked["size"], asked["anchor"], asked["bucket"] = left["start"], left["size"], left["anchor"], left["to"]
            out.append((int(own["id"][0]), int(own["text"][0]), merged(gone["start"], gone["start"] + gone["size"]).tobytes(), asked.tobytes() or None))
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary(), pa.binary()], strict=True)], ["id", "text", "gone", "asked"])

    return judged.groupBy("bucket").applyInArrow(gather, SPANS)


def older_windows(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Runs of contested contexts that earlier documents have, found over the index of each bucket."""
    asked = marks.filter("asked is not null").select("id", "text", "asked")
    names = ["bucket", "id", "text", "start", "context"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                out = []
                for key, text, body, wanted in zip(*[c.to_pylist() for c in part.columns], strict=True):
                    raw = body.encode()
                    out += [(int(w["bucket"]), key, text, int(w["start"]), raw[w["start"] : w["start"] + w["size"]]) for w in np.frombuffer(wanted, ASKED)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()], strict=True)], names)

    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        body = rows.column("context").to_pylist()
        owner, start = rows.column("id").to_numpy(), rows.column("start").to_numpy()
        index = RunIndex(np.frombuffer(b"".join(body), np.uint8), np.array([len(b) for b in body]), owner, LENGTH)
        text, at = index.earlier()
        begin = start[text] + at
        found = rows.select(["id", "text"]).take(pa.array(text))
        spans = np.stack([begin, begin + LENGTH], axis=1).astype(np.int32)
        order = np.lexsort((begin, text))
        text, spans, found = text[order], spans[order], found.take(pa.array(order))
        heads = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)
        gone = [merged(*spans[a:b].T).tobytes() for a, b in zip(heads, [*heads[1:], len(text)], strict=False)]
        return found.take(pa.array(heads)).append_column("gone", pa.array(gone, pa.binary()))

    pieces_of = texts.withColumnRenamed("body", "own_body").join(asked, ["id", "text"]).select("id", "text", "own_body", "asked")
    cuts = pieces_of.mapInArrow(cut, "bucket int, id long, text long, start int, context binary")
    return cuts.groupBy("bucket").applyInArrow(match, "id long, text long, gone binary")


def spans_to_remove(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` (a hash) and ``gone``, packed runs of bytes, for texts that lose some."""
    spark = docs.sparkSession
    texts = docs.filter(docs[key].isNotNull() & (F.octet_length(docs[text]) >= LENGTH)).select(
        docs[key].cast("long").alias("id"), F.xxhash64(docs[text]).alias("text"), docs[text].alias("body")
    )
    total = texts.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET
    marks = settle(spark, marked_texts(judged_contexts(dealt_contexts(texts, buckets), buckets)), "marks")
    older = older_windows(texts, marks)
    spans = marks.select("id", "text", "gone").union(older).filter(F.octet_length("gone") > 0)
    return spans.groupBy("id", "text").agg(F.array_join(F.transform(F.collect_list("gone"), F.hex), "").alias("gone"))


def cut_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` for every document."""
    spans = settle(docs.sparkSession, spans_to_remove(docs, key, text), "spans").withColumnRenamed("text", "hash")
    own = docs.select(docs[key].alias("key"), docs[text].alias("body"), F.xxhash64(docs[text]).alias("own_hash"))
    joined = own.join(spans, (own["key"] == spans["id"]) & (own["own_hash"] == spans["hash"]), "left").select("key", "body", "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                out = []
                for body, gone in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    raw = (body or "").encode()
                    runs = merged(*np.frombuffer(bytes.fromhex(gone or ""), np.int32).reshape(-1, 2).T)
                    edges = [0, *runs.ravel().tolist(), len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((kept, len(raw), len(raw) - len(kept), len(runs)))
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c) for c in zip(*out, strict=True)]], ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = dict(docs.dtypes)[key]
    return joined.mapInArrow(cut, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key)


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    kept = cut_texts(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

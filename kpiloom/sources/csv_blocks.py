"""Records of CSV files of any size, where many tasks share one file.

Spark cuts a file into blocks at line ends, which may lie inside a quoted field. A first pass
counts the quotes of each block, which tells the blocks that begin inside a field; a second one
joins the lines of each record. Only records that lie across the end of a block are put together
by a shuffle.

As in ``csv_lines``, a field that holds a quote is quoted itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.session import steady_splits

BLOCK_BYTES = 64 * 1024 * 1024
RECORD = "file_path string, modified bigint, start bigint, begins boolean, text string"

Block = tuple[str, int]  # path of the file, first byte


def blocks_of(batch: pa.RecordBatch) -> Iterator[tuple[Block, int, pa.Array]]:
    """The lines of each block in a batch, with the time of its file."""
    path, start = batch["file_path"], batch["start"]
    cuts = [0, len(batch)]
    if (path[0], start[0]) != (path[-1], start[-1]):
        other = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1]))
        cuts[1:1] = (np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1).tolist()
    for first, end in zip(cuts, cuts[1:]):
        yield (path[first].as_py(), start[first].as_py()), batch["modified"][first].as_py(), batch["text"][first:end]


def joining_lines(inside: frozenset[Block]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins lines to records, without headers and empty lines. ``inside`` names the blocks that begin inside a field.

    Of a record that lies across blocks each part is a row, and ``begins`` tells the first one; it is NULL for whole records."""

    def rows(block: Block, modified: int, begins: bool | None, texts: pa.Array) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(v, t), len(texts)) for v, t in ((block[0], pa.string()), (modified, pa.int64()), (block[1], pa.int64()), (begins, pa.bool_()))]
        return pa.RecordBatch.from_arrays([*same, texts], ["file_path", "modified", "start", "begins", "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, modified, within, header = None, 0, False, False
        held = pa.array([], pa.string())  # the record that goes on in the next batch; ``within``: it began in an earlier block
        for batch in batches:
            if not len(batch):
                continue
            for at, time, lines in blocks_of(batch):
                if at != block:
                    if len(held):
                        yield rows(block, modified, not within, held)
                    block, modified, within, header, held = at, time, at in inside, at[1] == 0, held[:0]
                lines = pa.concat_arrays([held, lines.cast(pa.string())])
                quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
                after = (within + np.cumsum(quotes)) % 2
                first = np.flatnonzero(after[:-1] == 0) + 1  # a record begins where the line before ends outside of quotes
                offsets = pa.array(np.concatenate([[0], first, [len(lines)]]), pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
                whole = len(texts) - int(after[-1])
                held, texts = texts[whole:], texts[:whole]
                if within and whole:
                    yield rows(block, modified, False, texts[:1])
                    texts, within = texts[1:], False
                texts = texts.filter(pc.not_equal(texts, ""))
                if header and len(texts):
                    texts, header = texts[1:], False
                yield rows(block, modified, None, texts)
        if len(held):
            yield rows(block, modified, not within, held)

    return join


def records(spark: SparkSession, paths: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per record after the header of each file: file_path, modified (its time in microseconds) and text."""
    found = F.col("_metadata")
    lines = steady_splits(spark, block_bytes).read.text(paths, lineSep="\n").select(
        found["file_path"].alias("file_path"), F.unix_micros(found["file_modification_time"]).alias("modified"),
        found["file_block_start"].alias("start"), F.col("value").alias("text"),
    )
    quotes = F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"'), F.lit(""))))
    inside, cut, within = set(), set(), {}
    for path, start, count in sorted(lines.groupBy("file_path", "start").agg(quotes).collect()):  # one row a block
        before, after = within.get(path, 0), (within.get(path, 0) + count) % 2
        within[path] = after
        if before:
            inside.add((path, start))
        if before or after:
            cut.add((path, start))
    join = joining_lines(frozenset(inside))
    columns = ("file_path", "modified", "text")
    whole = lines.mapInArrow(join, RECORD).filter("begins IS NULL").select(*columns)
    if not cut:
        return whole
    crossed = F.broadcast(lines.sparkSession.createDataFrame(sorted(cut), "file_path string, start bigint"))
    parts = lines.join(crossed, ["file_path", "start"], "left_semi").select(lines.columns).mapInArrow(join, RECORD).filter("begins IS NOT NULL")
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file_path").orderBy("start", "begins"))
    ordered = F.array_sort(F.collect_list(F.struct("start", "begins", "text")))
    text = F.array_join(F.transform(ordered, lambda part: part["text"]), "\n").alias("text")
    return whole.union(parts.withColumn("number", number).groupBy("file_path", "modified", "number").agg(text).select(*columns))

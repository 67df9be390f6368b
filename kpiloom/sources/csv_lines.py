"""CSV records rebuilt from delivered lines.

A delivery is a table of physical lines (file_path, line_number, line). A CSV
record may span lines when a quoted field holds a newline. Under CSV quoting a
quote character toggles "inside quotes" (a doubled quote toggles twice), so a
line starts a new record exactly when the number of quote characters in the
earlier lines of its file is even. That parity and the record start are running
aggregates computed block by block, so files of any size parse in parallel. Fields are then split by a CSV pattern and unquoted, all with Spark's
native string functions.

Parsing rules: comma separator, double-quote quoting with doubled inner quotes,
header on line 1 (byte-order mark and surrounding spaces removed from names),
empty lines skipped, an empty unquoted field is NULL, a quoted empty field is ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Doubled inner quotes, newlines inside quotes kept, and '' told apart from an empty unquoted field.
CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "multiLine": "true"}
BOM = "\ufeff"  # byte-order mark that may open a header line
DEFAULT_BLOCK = 1 << 16


def _quote_parity(line: Column) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2


def _without_return(text: Column) -> Column:
    """Text without the carriage return that a CR LF line end leaves behind."""
    return F.when(F.endswith(text, F.lit("\r")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The numbered physical lines of whole files (file_path, content, plus ``keep``).

    Lines end in LF or CR LF; the carriage return stays on the line, as it may lie
    inside a quoted field, and is removed at the end of a record."""
    numbered = files.select("file_path", *keep, F.posexplode(F.split("content", "\n")).alias("_at", "line"))
    return numbered.select("file_path", (F.col("_at") + 1).cast("bigint").alias("line_number"), *keep, "line")


def records(lines: DataFrame, keep: tuple[str, ...] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per CSV record: file_path, record_line (its first line), record_number
    (1-based among the file's non-empty records after the header, NULL for the
    header and empty lines), text, plus ``keep`` columns (constant per file).

    Lines are cut into blocks of ``block`` consecutive line numbers. One window
    pass per block computes, for both possible quote parities entering the
    block, which lines start records, the latest record start and the running
    count of data records. A small pass over the block summaries of each file
    then fixes every block's real entering parity and carry-ins, and a join of
    that summary (one row per block) finishes each line.
    """
    f, n = "file_path", "line_number"
    df = lines.select(f, n, "line", *keep)
    df = df.withColumn("_blk", F.floor(F.col(n) / block)).withColumn("_q", _quote_parity(F.col("line")))
    w = Window.partitionBy(f, "_blk").orderBy(n).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_qb", F.sum("_q").over(w) - F.col("_q"))
    data_line = (F.col(n) > 1) & ~F.col("line").isin("", "\r")
    for c in (0, 1):
        df = df.withColumn(f"_s{c}", (F.col("_qb") + c) % 2 == 0)
    for c in (0, 1):
        df = df.withColumn(f"_ls{c}", F.max(F.when(F.col(f"_s{c}"), F.col(n))).over(w)).withColumn(
            f"_n{c}", F.sum(F.when(F.col(f"_s{c}") & data_line, 1).otherwise(0)).over(w)
        )
    blocks = df.groupBy(f, "_blk").agg(
        F.sum("_q").alias("_bq"),
        *[F.max(F.when(F.col(f"_s{c}"), F.col(n))).alias(f"_L{c}") for c in (0, 1)],
        *[F.sum(F.when(F.col(f"_s{c}") & data_line, 1).otherwise(0)).alias(f"_N{c}") for c in (0, 1)],
    )
    before = Window.partitionBy(f).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_c", F.coalesce(F.sum("_bq").over(before), F.lit(0)) % 2)
    blocks = blocks.withColumn("_L", F.when(F.col("_c") == 0, F.col("_L0")).otherwise(F.col("_L1")))
    blocks = blocks.withColumn("_N", F.when(F.col("_c") == 0, F.col("_N0")).otherwise(F.col("_N1")))
    blocks = blocks.select(
        f, "_blk", "_c", F.max("_L").over(before).alias("_carry_line"),
        F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_carry_n"),
    )
    df = df.join(blocks, [f, "_blk"], "inner")

    def actual(prefix: str) -> Column:
        return F.when(F.col("_c") == 0, F.col(f"{prefix}0")).otherwise(F.col(f"{prefix}1"))

    df = df.select(
        f, n, "line", *keep,
        F.coalesce(actual("_ls"), F.col("_carry_line")).alias("record_line"),
        F.when(actual("_s") & data_line, F.col("_carry_n") + actual("_n")).alias("_number"),
    )
    grouped = df.groupBy(f, "record_line", *keep).agg(
        F.array_sort(F.collect_list(F.struct(n, "line"))).alias("_parts"),
        F.max("_number").alias("record_number"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return grouped.select(f, "record_line", "record_number", *keep, _without_return(text).alias("text"))


def split_fields(text: Column, width: int) -> Column:
    """The record's first ``width`` fields as an array of strings, read by Spark's own
    CSV function; empty unquoted fields and fields the record lacks are NULL."""
    names = [f"f{i}" for i in range(width)]
    record = F.from_csv(text, ", ".join(f"{n} string" for n in names), CSV_OPTIONS)
    # the one-element array has the record parsed once, not once per field
    return F.element_at(F.transform(F.array(record), lambda r: F.array(*[r[n] for n in names])), 1)


def header_width(lines: DataFrame) -> int:
    """The most fields any header line can have (its commas plus one)."""
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    return int(lines.filter(F.col("line_number") == 1).agg(F.max(commas)).first()[0] or 0) + 1


def header_name(name: Column) -> Column:
    """A header name without a leading byte-order mark and surrounding spaces."""
    return F.trim(F.regexp_replace(name, f"^{BOM}", ""))


def header_names(lines: DataFrame, keep: tuple[str, ...] = (), width: int | None = None) -> DataFrame:
    """One row per file with the column ``names`` of its header line (line 1)."""
    first = lines.filter(F.col("line_number") == 1)
    fields = split_fields(_without_return(F.col("line")), width or header_width(lines))
    return first.select("file_path", *keep, F.transform(fields, header_name).alias("names"))


def parse(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(headers, data): headers has one row per file with ``names``; data one row per
    non-empty record after line 1 with ``fields`` and ``record_number`` (1-based
    among the file's data records, repeats counted). Fields beyond the widest
    header belong to no column and are left out."""
    width = header_width(lines)
    headers = header_names(lines, keep, width)
    recs = records(lines, keep)
    data = recs.filter(F.col("record_number").isNotNull()).select(
        "file_path", *keep, "record_line", "record_number", split_fields(F.col("text"), width).alias("fields")
    )
    return headers, data


def named_fields(names: Column, fields: Column) -> Column:
    """(column_name, value) pairs of a record. A blank name is no column, and of a
    name repeated in one header the first field counts."""
    pairs = F.transform(
        names, lambda n, i: F.struct(n.alias("column_name"), F.try_element_at(fields, i + 1).alias("value"))
    )
    return F.filter(
        pairs, lambda p, i: (p["column_name"] != "") & (F.array_position(names, p["column_name"]) == i + 1)
    )


def bind(
    headers: DataFrame, data: DataFrame, columns: list[str], keep: tuple[str, ...] = (),
    stored: list[str] | None = None,
) -> DataFrame:
    """Records as rows of the given columns (all text), values bound by exact header name.

    ``stored`` names the resulting columns where they differ from the header names.
    A column missing from a file's header is NULL; fields beyond the header are ignored.
    """
    joined = data.join(headers.select("file_path", "names"), "file_path", "inner")
    joined = joined.withColumn("_row", F.map_from_entries(named_fields(F.col("names"), F.col("fields"))))
    return joined.select(
        "file_path", *keep, "record_number",
        *[F.col("_row").getItem(c).alias(s) for c, s in zip(columns, stored or columns)],
    )

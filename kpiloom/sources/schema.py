"""Feed schemas learned from delivered headers and values.

* Evolution: a feed's schema is the union of its header names in order of first
  appearance (files ordered by arrival time, then path; names in header order).
  Names are never removed; reordered headers change nothing.
* Inference: a column's type comes from its values in the first file that
  carries it: bigint, double, date, boolean or string, the first that fits all.
* Drift: values that do not fit their column's type are listed (and load as NULL
  in a typed table).

All three work on a long (file, record, column, value) form of the parsed
records, so they are ordinary distributed aggregations; only the final list of
column names (a few dozen strings per feed) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.sources.csv_lines import named_fields

BIGINT, DOUBLE, DATE, BOOLEAN, STRING = "bigint", "double", "date", "boolean", "string"
TYPE_ORDER = (BIGINT, DOUBLE, DATE, BOOLEAN)

INTEGER_TEXT = r"^-?\d+$"
DECIMAL_TEXT = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def fits(value: Column, data_type: str) -> Column:
    """Whether text ``value`` is a valid literal of ``data_type`` (surrounding spaces not allowed)."""
    if data_type == BIGINT:
        return value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    if data_type == DOUBLE:
        return value.rlike(DECIMAL_TEXT)
    if data_type == DATE:
        return value.rlike(DATE_TEXT) & value.try_cast("date").isNotNull()
    if data_type == BOOLEAN:
        return F.lower(value).isin("true", "false")
    return F.lit(True)


def fits_named(value: Column, type_col: Column) -> Column:
    """``fits`` for a per-row type name."""
    out = F.lit(True)
    for t in reversed(TYPE_ORDER):
        out = F.when(type_col == t, fits(value, t)).otherwise(out)
    return out


def long_fields(headers: DataFrame, data: DataFrame) -> DataFrame:
    """(feed, file_path, record_number, column_name, value) for every field bound to a header name."""
    j = data.join(headers.select("file_path", "names"), "file_path", "inner")
    pairs = named_fields(F.col("names"), F.col("fields"))
    return j.select("feed", "file_path", "record_number", F.explode(pairs).alias("p")).select(
        "feed", "file_path", "record_number", "p.column_name", "p.value"
    )


def evolve(headers: DataFrame) -> DataFrame:
    """(feed, column_name, position, first_file, first_ts): the evolved schema of each feed."""
    e = headers.select("feed", "file_path", "file_modified_ts", F.posexplode("names").alias("pos", "column_name"))
    e = e.filter(F.col("column_name") != "")  # a blank name is no column
    first = e.groupBy("feed", "column_name").agg(F.min(F.struct("file_modified_ts", "file_path", "pos")).alias("f"))
    return merge_schemas(first.select("feed", "column_name", F.col("f.file_modified_ts").alias("first_ts"),
                                      F.col("f.file_path").alias("first_file"), F.col("f.pos").alias("first_pos")))


def merge_schemas(*entries: DataFrame, carry: tuple[str, ...] = (), since: tuple[str, ...] = ()) -> DataFrame:
    """Combine remembered and newly seen schema entries: the earliest appearance
    of a name wins (with its ``carry`` columns); positions follow first appearance.

    ``since`` names columns that rank before arrival time, such as the ingest batch:
    what was stored first then keeps its type and place when an older file arrives late."""
    allv = entries[0]
    for e in entries[1:]:
        allv = allv.unionByName(e)
    cols = [*since, "first_ts", "first_file", "first_pos", *carry]
    first = allv.groupBy("feed", "column_name").agg(F.min(F.struct(*cols)).alias("f"))
    first = first.select("feed", "column_name", *[F.col(f"f.{c}").alias(c) for c in cols])
    order = F.row_number().over(Window.partitionBy("feed").orderBy(*since, "first_ts", "first_file", "first_pos"))
    return first.withColumn("position", order.cast("int"))


def infer_types(schema: DataFrame, fields: DataFrame) -> DataFrame:
    """(feed, column_name, data_type) from the values of each column's first file."""
    firsts = schema.select("feed", "column_name", F.col("first_file").alias("file_path"))
    vals = fields.join(firsts, ["feed", "column_name", "file_path"], "inner").filter(F.col("value").isNotNull())
    agg = vals.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(~fits(F.col("value"), t)).alias(f"_bad_{t}") for t in TYPE_ORDER]
    )
    typed = F.lit(STRING)
    for t in reversed(TYPE_ORDER):
        typed = F.when((F.col("_n") > 0) & (F.col(f"_bad_{t}") == 0), F.lit(t)).otherwise(typed)
    inferred = agg.select("feed", "column_name", typed.alias("data_type"))
    out = schema.select("feed", "column_name").join(inferred, ["feed", "column_name"], "left")
    return out.select("feed", "column_name", F.coalesce("data_type", F.lit(STRING)).alias("data_type"))


def type_drift(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Non-NULL fields that do not fit their column's inferred type."""
    j = fields.filter(F.col("value").isNotNull()).join(types, ["feed", "column_name"], "inner")
    bad = j.filter(~fits_named(F.col("value"), F.col("data_type")))
    return bad.select("feed", "file_path", F.col("record_number").cast("bigint"), "column_name", "value")


def typed_column(value: Column, data_type: str) -> Column:
    """Text converted to ``data_type``; a value that does not fit becomes NULL."""
    if data_type == STRING:
        return value
    if data_type == BOOLEAN:
        return F.when(fits(value, BOOLEAN), F.lower(value) == "true")
    return F.when(fits(value, data_type), value.try_cast(data_type))


def column_names(spark: SparkSession, schema: DataFrame, feed: str) -> list[str]:
    """The ordered column names of one feed (a short list of names)."""
    rows = schema.filter(F.col("feed") == feed).orderBy("position").select("column_name").collect()
    return [r["column_name"] for r in rows]


def stored_names(names: list[str], reserved: tuple[str, ...] = (), exact: tuple[str, ...] = ()) -> list[str]:
    """Column names for header names, in order. Names in ``exact`` stay as they are. Any
    other name that equals, but for case, one of those, a reserved name or an earlier
    name gets the next free number (``status``, ``STATUS_2``)."""
    taken = {r.lower() for r in (*reserved, *exact)}
    out = []
    for name in names:
        stored, number = name, 1
        while name not in exact and stored.lower() in taken:
            number += 1
            stored = f"{name}_{number}"
        taken.add(stored.lower())
        out.append(stored)
    return out

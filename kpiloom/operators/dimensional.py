"""Dimensional-modelling operators: newest row per key, lookups and star joins,
version history with validity intervals, and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(df: DataFrame, ts: str, key: str | list[str]) -> list[Column]:
    """Newest stamp first, NULL stamps last; ties broken by every other column,
    descending with NULLs last, so the same row wins on every run."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != ts]
    return [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def latest_per_key(df: DataFrame, key: str | list[str], ts: str) -> DataFrame:
    """The whole newest row of each key (type-1 dimension), NULLs of that row included.

    ``row_number() = 1`` lets Spark run a partial top-1 (WindowGroupLimit) in every
    map task before the shuffle, so a key with many versions ships one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*version_order(df, ts, keys))
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def lookup(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join: every fact row stays once (dimension keys are unique);
    a NULL or unknown key gets NULL attributes. The key comes first.

    No strategy is forced: adaptive execution broadcasts a dimension measured under
    Spark's threshold and otherwise sort-merge joins, splitting skewed fact
    partitions (rows without a key included).
    """
    clash = (set(fact.columns) & set(dim.columns)) - {key}
    if clash:
        raise ValueError(f"columns present on both sides of the {key} lookup: {sorted(clash)}")
    return fact.join(dim, on=key, how="left")


def star_join(fact: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Chained lookups; the last key ends up first."""
    for dim, key in lookups:
        fact = lookup(fact, dim, key)
    return fact


def validity_intervals(versions: DataFrame, key: str, ts: str, valid_from: str = "valid_from") -> DataFrame:
    """Type-2 history: exact duplicate versions collapse; each version is valid
    from its stamp until the next greater stamp of the same key (NULL if none).

    The next stamp comes from a window over the key's distinct stamps only, so
    the sort per key holds one row per delivery, not one per version row.
    """
    distinct = versions.distinct()
    stamps = distinct.select(key, ts).distinct()
    w = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_last())
    stamps = stamps.withColumn("valid_to", F.lead(ts).over(w))
    out = distinct.join(stamps, on=[key, ts], how="inner")
    out = out.withColumnRenamed(ts, valid_from)
    return out.withColumn("is_current", F.col("valid_to").isNull())

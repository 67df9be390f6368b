"""Column expressions for whole texts that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.session import work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
GAP = "[ \\t-\\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, in any file system that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """Words between ASCII white space, in order. NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return bind(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, GAP)))


def packed(df: DataFrame, name: str = "_row") -> Column:
    """All columns of ``df`` as one struct, so that columns added later cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name)


def settle(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps do not work it out again, lost executors do not lose it, and Spark knows
    its true size when it chooses a join.
    """
    path = f"{work_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

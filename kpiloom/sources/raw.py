"""Raw-layer tables: names and locations.

A raw table is a Parquet dataset named ``<name>.parquet`` under a base folder
(a single file or a folder of appended batches; Spark reads both the same way).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ENTITIES = "public_entities"
INDICATORS = "performance_indicators"
MEASUREMENTS = "performance_measurements"
SURVEYS = "beneficiary_satisfaction"
TRAININGS = "training_programs"
FEED_LINES = "feed_lines"
CSV_FILES = "csv_files"

RAW_TABLES = (ENTITIES, INDICATORS, MEASUREMENTS, SURVEYS, TRAININGS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_source(base: str, name: str) -> str:
    """A table's path for Structured Streaming, whether the table is one file or a folder of files.

    A plain path must be a folder there; a pattern, here one that fits only the table, may be either."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written there yet. Any other error stops the job."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

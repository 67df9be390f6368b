"""Versioned master data: entity history with validity intervals, as-of lookups,
change feeds between snapshots and incremental dimension merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.operators.changes import INSERT, keyed_change_feed
from kpiloom.operators.dimensional import latest_per_key, validity_intervals
from kpiloom.plans import _inputs as I
from kpiloom.plans import clean as C
from kpiloom.plans import star
from kpiloom.sources import raw

STAMP = star.STAMP
DEFAULT_T1 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_T2 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_MERGE_T1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

ENTITY_ATTRS = [c for c, _, _ in C.ENTITIES.columns if c not in ("entity_id", STAMP)]


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def entity_history(clean_entities: DataFrame) -> DataFrame:
    hist = validity_intervals(clean_entities, "entity_id", STAMP)
    return hist.select("entity_id", *ENTITY_ATTRS, "valid_from", "valid_to", "is_current")


def _versions_by_stamp(history: DataFrame) -> DataFrame:
    """One row per (entity_id, valid_from): distinct versions sharing a stamp are
    resolved to the greatest attributes, so reruns agree."""
    return history.groupBy("entity_id", "valid_from").agg(
        F.max(F.struct("entity_name_en", "sector", "entity_status", "region")).alias("_attrs")
    )


def _as_of_attributes(out: DataFrame) -> DataFrame:
    return out.select(
        "measurement_id",
        "entity_id",
        "measurement_date",
        "actual_value",
        "on_target_flag",
        "version_ts",
        F.col("_attrs.entity_name_en").alias("entity_name_en"),
        F.col("_attrs.sector").alias("sector"),
        F.col("_attrs.entity_status").alias("entity_status"),
        F.col("_attrs.region").alias("region"),
    )


def _cutoff(date_col: str) -> Column:
    """Midnight UTC after the date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(date_col, 1)).cast("bigint") * 86400)


def measurements_as_of(measurements: DataFrame, history: DataFrame) -> DataFrame:
    """Each measurement with the entity version in force at the end of its date
    (the earliest version when none was yet).

    Versions become validity intervals, one row per (entity, stamp), and each
    measurement is joined to the interval of its own entity that holds its date.
    Spark broadcasts the intervals if they are small enough.
    """
    versions = _versions_by_stamp(history)
    order = Window.partitionBy("entity_id").orderBy("valid_from")
    intervals = versions.select(
        F.col("entity_id").alias("_entity"),
        F.col("valid_from").alias("version_ts"),
        F.lead("valid_from").over(order).alias("_next"),
        (F.row_number().over(order) == 1).alias("_first"),
        "_attrs",
    )
    m = measurements.withColumn("_cutoff", _cutoff("measurement_date"))
    iv = intervals
    in_force = (
        (m["entity_id"] == iv["_entity"])
        & m["_cutoff"].isNotNull()
        & ((iv["version_ts"] < m["_cutoff"]) | iv["_first"])
        & (iv["_next"].isNull() | (iv["_next"] >= m["_cutoff"]))
    )
    return _as_of_attributes(m.join(iv, in_force, "left"))


def snapshot(clean_versions: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    """The type-1 dimension as it stood at ``as_of`` (versions stamped up to it)."""
    return latest_per_key(clean_versions.filter(F.col(STAMP) <= _ts(as_of)), key, STAMP).drop(STAMP)


def dimension_change_feed(clean_versions: DataFrame, key: str, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    return keyed_change_feed(snapshot(clean_versions, key, t1), snapshot(clean_versions, key, t2), key)


def measurement_change_feed(raw_measurements: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """What the clean table gains from ``t1`` to ``t2``: the clean rows that arrived in between.

    Raw rows are only ever added and each is cleaned by itself, so the earlier
    table is part of the later one and nothing is deleted.
    """
    arrived = raw_measurements.filter((F.col("_ingest_ts") > _ts(t1)) & (F.col("_ingest_ts") <= _ts(t2)))
    return C.clean_measurements(arrived).select(F.lit(INSERT).alias("change_type"), "*")


def merge_latest(stored: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Merge a batch of versions into a stored dimension that keeps its stamps.

    The newest batch row of a key replaces the stored row unless the stored one
    is newer; new keys are inserted, untouched keys stay. Replaying a batch
    yields the same result.
    """
    return latest_per_key(stored.unionByName(batch), key, ts)


def upsert_dim_entities(clean_entities: DataFrame, t1: dt.datetime = DEFAULT_MERGE_T1) -> tuple[DataFrame, DataFrame]:
    """(stored dimension up to t1 with stamps, batch of later versions)."""
    stored = latest_per_key(clean_entities.filter(F.col(STAMP) <= _ts(t1)), "entity_id", STAMP)
    batch = clean_entities.filter(F.col(STAMP) > _ts(t1))
    return stored, batch


def dim_entities_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_history(I.clean_table(spark, data_dir, C.ENTITIES))


def fact_measurements_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurements_as_of(
        I.measurements(spark, data_dir), entity_history(I.clean_table(spark, data_dir, C.ENTITIES))
    )


def change_feed_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_change_feed(I.clean_table(spark, data_dir, C.ENTITIES), "entity_id", DEFAULT_T1, DEFAULT_T2)


def change_feed_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_change_feed(
        I.clean_table(spark, data_dir, C.INDICATORS), "indicator_id", DEFAULT_T1, DEFAULT_T2
    )


def change_feed_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurement_change_feed(raw.read_table(spark, data_dir, raw.MEASUREMENTS), DEFAULT_T1, DEFAULT_T2)

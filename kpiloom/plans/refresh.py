"""Refresh entry points: rebuild the clean layer, the star schema or both, or carry changes
of the raw tables through to both.

All tables of a root folder live in its ``Store``: a refresh writes them in dependency order
and then makes them current together, with the changes of each under the refresh's number.

* ``refresh_all`` (and its halves) takes whole raw tables. Every table is written anew and
  compared with the one before.
* ``refresh_added`` takes new raw rows only. They are cleaned and appended; a dimension row is
  looked for again only where its key got a new version, and a fact row is written again only
  where its dimension row changed.
* ``withdraw`` takes raw rows back, and with them all that was derived from them.

The clean layer's rule counts are observed during the writes, so the quality report costs no
extra scan. Dimensions are written before the facts and read back, so they are computed once
for three facts and their size is known when Spark plans the joins. Tables that do not depend
on each other are written by concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators.quality import observed_report
from kpiloom.plans import clean as C
from kpiloom.plans import star
from kpiloom.plans.monitoring import assert_schemas, rejected_rows
from kpiloom.session import work_dir
from kpiloom.sinks import tables as T
from kpiloom.sinks.store import Refresh, Store, Version, keys_of
from kpiloom.sources import raw

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Independent tables of one layer are written by up to this many concurrent Spark jobs.
MAX_CONCURRENT_WRITES = 5

# (dimension, clean table, key, how it is built)
DIMENSIONS = (
    (star.DIM_ENTITIES, C.ENTITIES.name, "entity_id", star.dim_entities),
    (star.DIM_INDICATORS, C.INDICATORS.name, "indicator_id", star.dim_indicators),
)
# (fact, clean table, its own id, the dimensions it looks up, in order)
FACTS = (
    (star.FACT_MEASUREMENTS, C.MEASUREMENTS.name, "measurement_id", (star.DIM_INDICATORS, star.DIM_ENTITIES)),
    (star.FACT_SURVEYS, C.SURVEYS.name, "survey_id", (star.DIM_ENTITIES,)),
    (star.FACT_TRAININGS, C.TRAININGS.name, "training_id", (star.DIM_ENTITIES,)),
)
DIMENSION_KEYS = {name: key for name, _, key, _ in DIMENSIONS}
BUILD_FACT = {
    star.FACT_MEASUREMENTS: star.fact_measurements, star.FACT_SURVEYS: star.fact_surveys, star.FACT_TRAININGS: star.fact_trainings,
}
# (layer, table, its own id) of the ten derived tables
DERIVED = (
    *[(SILVER, t.name, t.columns[0][0]) for t in C.CLEAN_TABLES],
    *[(GOLD, name, key) for name, _, key, _ in DIMENSIONS],
    *[(GOLD, name, key) for name, _, key, _ in FACTS],
)
COMMENTS = {t.name: t.comment for t in C.CLEAN_TABLES} | star.COMMENTS


@dataclass(frozen=True)
class Warehouse:
    """The tables under a root folder, and the databases that show them in the session's catalog."""

    root: str
    silver_db: str
    gold_db: str
    bronze_db: str | None = None  # None: the raw tables are not shown

    @classmethod
    def at(cls, root: str) -> Warehouse:
        """The warehouse of a root folder, with databases of its own: two roots share no names."""
        root = root.rstrip("/")
        tag = hashlib.sha256(root.encode()).hexdigest()[:8]
        return cls(root, f"{SILVER}_{tag}", f"{GOLD}_{tag}", f"{BRONZE}_{tag}")

    @property
    def store(self) -> Store:
        return Store(self.root)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self.store.table(spark, name)

    def expose(self, spark: SparkSession) -> None:
        """Shows the current tables as views with comment and tags.

        Each view is replaced in one step. A new session may call this to see the tables of an earlier one."""
        databases = {BRONZE: self.bronze_db, SILVER: self.silver_db, GOLD: self.gold_db}
        for database in filter(None, databases.values()):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

        def show(version: Version) -> None:
            tags = {"quality": version.layer, "layer": version.layer, T.CHANGE_FEED_PROPERTY: "true"}
            comment = COMMENTS.get(version.name, f"Raw {version.name} records as delivered.")
            spec = T.TableSpec(f"{databases[version.layer]}.{version.name}", comment, tags)
            T.replace_view(spark, spec, [f"{self.root}/{p.path}" for p in version.parts], same_columns=version.layer != BRONZE)

        _in_parallel([lambda v=v: show(v) for v in self.store.versions(spark).values() if databases[v.layer]])


def scratch_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse of its own under the shared checkpoint folder (one per run)."""
    return Warehouse.at(work_dir(spark, job))


def _warehouse(spark: SparkSession, job: str, root: str | None) -> Warehouse:
    return Warehouse.at(root) if root else scratch_warehouse(spark, job)


def _in_parallel(tasks: list) -> list:
    """Run independent table writes as concurrent Spark jobs; results keep task order."""
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_WRITES)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _clean_all(
    refresh: Refresh, raws: dict[str, DataFrame], write: Callable[[C.CleanTable, DataFrame], None]
) -> DataFrame:
    """Cleans raw tables and hands each to ``write``. Stores and returns the rule report of their rows, and
    keeps rows that a drop rule rejects."""
    spark, root = refresh.spark, refresh.store.root
    assert_schemas(raws)

    def build(table: C.CleanTable):
        def task():
            observed = Observation(f"rules_{table.name}_{uuid.uuid4().hex[:8]}")
            write(table, C.clean(raws[table.raw_table], table, observation=observed))
            return observed_report(spark, observed, list(table.rules), table.name)

        return task

    report = reduce(DataFrame.unionByName, _in_parallel([build(t) for t in C.CLEAN_TABLES]))
    run = uuid.uuid4().hex[:12]
    report.write.mode("errorifexists").parquet(f"{root}/quality_report/run={run}")
    rejects = rejected_rows(raws)
    _in_parallel([
        lambda name=name, rows=rows: rows.write.mode("errorifexists").parquet(f"{root}/quarantine/{name}/run={run}")
        for name, rows in rejects.items()
    ])
    return report


def _rebuild_silver(refresh: Refresh, raws: dict[str, DataFrame]) -> DataFrame:
    return _clean_all(refresh, raws, lambda table, rows: refresh.replace(SILVER, table.name, rows))


def _rebuild_gold(refresh: Refresh, cleans: dict[str, DataFrame]) -> None:
    _in_parallel([
        lambda name=name, clean=clean, key=key, build=build: refresh.replace(GOLD, name, build(cleans[clean]), key)
        for name, clean, key, build in DIMENSIONS
    ])
    _in_parallel([
        lambda name=name, clean=clean, dims=dims: refresh.replace(GOLD, name, BUILD_FACT[name](cleans[clean], *map(refresh.read, dims)))
        for name, clean, _, dims in FACTS
    ])


def _finish(refresh: Refresh, wh: Warehouse, *layers: str) -> list:
    """Makes the refresh current; (layer, table, rows) of the derived tables in the given layers."""
    refresh.commit()
    wh.expose(refresh.spark)
    return [(layer, name, refresh.after[name].rows) for layer, name, _ in DERIVED if layer in layers]


def refresh_silver(spark: SparkSession, raws: dict[str, DataFrame], wh: Warehouse) -> tuple[list, DataFrame]:
    """Rebuild the five clean tables; returns (written tables, eight-rule report)."""
    refresh = Refresh(spark, wh.store)
    report = _rebuild_silver(refresh, raws)
    return _finish(refresh, wh, SILVER), report


def refresh_gold(spark: SparkSession, cleans: dict[str, DataFrame], wh: Warehouse) -> list:
    """Rebuild both dimensions, then the three facts, from the clean tables."""
    refresh = Refresh(spark, wh.store)
    _rebuild_gold(refresh, cleans)
    return _finish(refresh, wh, GOLD)


def refresh_all(spark: SparkSession, raws: dict[str, DataFrame], wh: Warehouse) -> tuple[list, DataFrame]:
    """Clean tables and rule report, then dimensions and facts read from the stored clean tables."""
    refresh = Refresh(spark, wh.store)
    report = _rebuild_silver(refresh, raws)
    _rebuild_gold(refresh, {t.name: refresh.read(t.name) for t in C.CLEAN_TABLES})
    return _finish(refresh, wh, SILVER, GOLD), report


def _carry_to_gold(refresh: Refresh) -> None:
    """Brings dimensions and facts up to date with the changes of the clean tables."""

    def dimension(name: str, clean: str, key: str, build: Callable) -> None:
        if name not in refresh.before:
            refresh.replace(GOLD, name, build(refresh.read(clean)), key)
        elif touched := keys_of(key, refresh.changes(clean)):
            refresh.update(GOLD, name, None, {key: touched}, build(refresh.read(clean).join(touched, key, "left_semi")), key)
        else:
            refresh.keep(name)

    def fact(name: str, clean: str, dims: tuple[str, ...]) -> None:
        build = lambda rows: BUILD_FACT[name](rows, *map(refresh.read, dims))
        if name not in refresh.before:
            refresh.replace(GOLD, name, build(refresh.read(clean)))
            return
        refresh.keep(name)
        changed = {}
        for dim in dims:
            key = DIMENSION_KEYS[dim]
            if keys := keys_of(key, refresh.changes(dim)):
                changed[key] = keys.join(refresh.read(dim), key, "left")  # a key that is gone has no attributes
        if removed := refresh.after[clean].removed:
            # with the dimensions as they were, clean rows give the fact rows that are stored
            as_stored = lambda rows: BUILD_FACT[name](rows, *[refresh.store.read(refresh.spark, refresh.before[d].parts) for d in dims])
            gone, left = as_stored(refresh.store.read(refresh.spark, removed)), as_stored(refresh.read(clean, added=False))
            if changed:
                refresh.take_back(name, gone)
                refresh.look_up_again(name, changed, left)
            else:
                refresh.take_back(name, gone, left)
        elif changed:
            refresh.look_up_again(name, changed)
        if added := refresh.after[clean].added:
            refresh.add(name, build(refresh.store.read(refresh.spark, added)))

    _in_parallel([lambda d=d: dimension(*d) for d in DIMENSIONS])
    _in_parallel([lambda n=name, c=clean, d=dims: fact(n, c, d) for name, clean, _, dims in FACTS])


def refresh_added(spark: SparkSession, added: dict[str, DataFrame], wh: Warehouse) -> Refresh:
    """Appends new rows to the five stored raw tables, and brings the ten derived tables up to date.

    Reads the new rows, the versions of entities and indicators, and the facts whose dimension rows changed."""
    refresh = Refresh(spark, wh.store)
    _in_parallel([lambda n=name, rows=rows: refresh.update(BRONZE, n, rows) for name, rows in added.items()])
    carry_added(refresh)
    _finish(refresh, wh)
    return refresh


def with_clean_columns(raw_table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with all columns that the clean layer reads; those that no delivery had are NULL."""
    table = next(t for t in C.CLEAN_TABLES if t.raw_table == raw_table)
    return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in table.raw_columns if c not in rows.columns])


def carry_added(refresh: Refresh) -> None:
    """Brings the derived tables up to date with the rows that ``refresh`` adds to the raw tables."""
    new = {}
    for name in raw.RAW_TABLES:
        parts = refresh.after[name].added
        new[name] = with_clean_columns(name, refresh.store.read(refresh.spark, parts) if parts else refresh.read(name).limit(0))
    _clean_all(refresh, new, lambda table, rows: refresh.update(SILVER, table.name, rows))
    _carry_to_gold(refresh)


def withdraw(spark: SparkSession, condition: Column, wh: Warehouse) -> Refresh:
    """Takes all rows that meet ``condition`` out of the five stored raw tables, and brings the ten derived
    tables to the state without them. Their change feeds record what went and what came back."""
    refresh = Refresh(spark, wh.store)
    gone = dict(zip(raw.RAW_TABLES, _in_parallel([lambda n=n: refresh.remove(BRONZE, n, condition) for n in raw.RAW_TABLES]), strict=True))

    def redo(table: C.CleanTable) -> None:
        refresh.keep(table.name)
        if gone[table.raw_table] is None:
            return
        # each raw row is cleaned by itself, so the clean rows that go are those of the raw rows that went
        left, lost = (C.clean(with_clean_columns(table.raw_table, rows), table) for rows in (refresh.read(table.raw_table), gone[table.raw_table]))
        refresh.take_back(table.name, lost, left)

    _in_parallel([lambda t=t: redo(t) for t in C.CLEAN_TABLES])
    _carry_to_gold(refresh)
    _finish(refresh, wh)
    return refresh


def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: raw.read_table(spark, data_dir, name) for name in raw.RAW_TABLES}


def _written(spark: SparkSession, results: list, with_layer: bool) -> DataFrame:
    if with_layer:
        return spark.createDataFrame(results, "layer string, table_name string, rows bigint")
    return spark.createDataFrame([(t, n) for _, t, n in results], "table_name string, rows bigint")


# The jobs below replace the tables under ``root``; without one they fill new tables.


def refresh_silver_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    results, _ = refresh_silver(spark, _raws(spark, data_dir), _warehouse(spark, "refresh_silver", root))
    return _written(spark, results, with_layer=False)


def refresh_gold_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    raws = _raws(spark, data_dir)
    cleans = {t.name: C.clean(raws[t.raw_table], t) for t in C.CLEAN_TABLES}
    results = refresh_gold(spark, cleans, _warehouse(spark, "refresh_gold", root))
    return _written(spark, results, with_layer=False)


def refresh_all_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    results, _ = refresh_all(spark, _raws(spark, data_dir), _warehouse(spark, "refresh_all", root))
    return _written(spark, results, with_layer=True)


UTC = dt.timezone.utc


def month_start(year: int, month: int = 1) -> dt.datetime:
    return dt.datetime(year, month, 1, tzinfo=UTC)


def arrived(spark: SparkSession, data_dir: str, after: dt.datetime | None, upto: dt.datetime) -> dict[str, DataFrame]:
    """The raw rows of a data folder that arrived after one time and no later than another."""
    stamp = F.col("_ingest_ts")
    new = stamp <= F.lit(upto) if after is None else (stamp > F.lit(after)) & (stamp <= F.lit(upto))
    return {name: rows.filter(new) for name, rows in _raws(spark, data_dir).items()}


def refresh_change_feeds(spark: SparkSession, data_dir: str, stamps: tuple[dt.datetime, ...] = (month_start(2023, 7), month_start(2025, 7))) -> DataFrame:
    """Change rows per refresh, table, kind of change and id, when the same tables are
    refreshed with what had arrived by each of ``stamps``."""
    wh = scratch_warehouse(spark, "refresh_change_feeds")
    for after, upto in zip((None, *stamps), stamps, strict=False):
        refresh_added(spark, arrived(spark, data_dir, after, upto), wh)
    frames, history = [], wh.store.history(spark)
    for _, table, key in DERIVED:
        changes = wh.store.feed(spark, table, history=history)
        if changes is not None:
            counted = changes.groupBy("refresh", "change_type", F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            frames.append(counted.select("refresh", F.lit(table).alias("table_name"), "change_type", "key_value", "rows"))
    return reduce(DataFrame.unionByName, frames)


WITHDRAWN = (month_start(2023, 10), month_start(2024, 1))


def withdraw_deliveries(spark: SparkSession, data_dir: str, since: dt.datetime = WITHDRAWN[0], until: dt.datetime = WITHDRAWN[1]) -> DataFrame:
    """Loads all raw tables, then takes back what arrived from ``since`` to before ``until``.

    Returns, for each derived table and id with a withdrawn row, the table's rows before and after."""
    wh = scratch_warehouse(spark, "withdraw_deliveries")
    refresh_added(spark, _raws(spark, data_dir), wh)
    stamp = F.col("_ingest_ts")
    refresh = withdraw(spark, (stamp >= F.lit(since)) & (stamp < F.lit(until)), wh)
    source = {t.name: t for t in C.CLEAN_TABLES}
    source |= {name: source[clean] for name, clean, *_ in (*DIMENSIONS, *FACTS)}
    frames = []
    for _, table, key in DERIVED:
        gone = refresh.changes(source[table].raw_table)
        if gone is None:
            continue
        ids = keys_of(key, C.clean(with_clean_columns(source[table].raw_table, gone), source[table]))
        held = lambda number: wh.store.table(spark, table, number).join(ids, key, "left_semi").groupBy(key)
        before = held(refresh.number - 1).agg(F.count(F.lit(1)).alias("rows_before"))
        after = held(refresh.number).agg(F.count(F.lit(1)).alias("rows_after"))
        rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")]
        frames.append(ids.join(before, key, "left").join(after, key, "left").select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), *rows))
    if not frames:
        return spark.createDataFrame([], "table_name string, key_value string, rows_before bigint, rows_after bigint")
    return reduce(DataFrame.unionByName, frames)


def table_tags(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Comment and tags of the ten derived tables, read from the catalog."""
    names = [(wh.silver_db, t.name) for t in C.CLEAN_TABLES] + [
        (wh.gold_db, t)
        for t in (star.DIM_ENTITIES, star.DIM_INDICATORS, star.FACT_MEASUREMENTS, star.FACT_SURVEYS,
                  star.FACT_TRAININGS)
    ]
    rows = []
    for db, table in names:
        meta = T.table_metadata(spark, f"{db}.{table}")
        props = meta["properties"]
        rows.append(
            (table, props.get("quality"), props.get("layer"), bool(meta["comment"]),
             props.get(T.CHANGE_FEED_PROPERTY) == "true")
        )
    return spark.createDataFrame(
        rows, "table_name string, quality string, layer string, has_comment boolean, change_feed boolean"
    )


def table_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two full refreshes into one warehouse, then the tags of every derived table."""
    wh = scratch_warehouse(spark, "table_tags")
    raws = _raws(spark, data_dir)
    refresh_all(spark, raws, wh)
    refresh_all(spark, raws, wh)
    return table_tags(spark, wh)

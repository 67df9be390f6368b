"""The whole load: delivered CSV files to raw tables, clean tables and star schema.

``Load`` keeps everything under one root folder. Each run reads only the files that no
earlier run has read, in this session or another, appends them to the raw tables and brings
the ten derived tables up to date with the new rows. A run that stopped halfway can be
started again: the ingest replays its unfinished batch, batches that no refresh has taken up
are taken up by the next one, and all tables switch together at its end.

Small raw batches are merged as they pile up, so years of small deliveries stay few files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans import feeds, star
from kpiloom.plans import refresh as R
from kpiloom.session import work_dir
from kpiloom.sinks.store import Refresh, merge_small_parts
from kpiloom.sources import ingest, raw

RUN_SCHEMA = "layer string, table_name string, new_files bigint, rows bigint"
RAW_FOLDER = "raw"


@dataclass(frozen=True)
class Load:
    """A landing folder of deliveries and the root folder of the tables made from them."""

    landing: str
    root: str
    form: str = ingest.CSV_FOLDER
    glob: str | None = None

    @property
    def warehouse(self) -> R.Warehouse:
        return R.Warehouse.at(self.root)

    @property
    def feed_ingest(self) -> ingest.FeedIngest:
        return ingest.FeedIngest(
            self.landing, f"{self.root}/{RAW_FOLDER}", f"{self.root}/state", self.glob, self.form,
            {feed: feeds.expected_columns(feed) for feed in raw.RAW_TABLES},
        )

    def ingest(self, spark: SparkSession) -> Refresh:
        """Reads new files, and takes up all stored batches that no refresh knows yet."""
        self.feed_ingest.run(spark)
        refresh = Refresh(spark, self.warehouse.store)
        known = {part.path for version in self.warehouse.store.history(spark) for part in version.added}
        for feed in raw.RAW_TABLES:
            folder = f"{RAW_FOLDER}/{feed}.parquet"
            stored = raw.if_written(lambda f=folder: spark.read.parquet(f"{self.root}/{f}"))
            batches = [] if stored is None else sorted(r[0] for r in stored.select("_batch").distinct().collect())
            new = [path for path in (f"{folder}/_batch={b}" for b in batches) if path not in known]
            if new:
                refresh.adopt(R.BRONZE, feed, new)
            else:
                self.leave(refresh, feed)
        return refresh

    def leave(self, refresh: Refresh, feed: str) -> None:
        """Keeps a raw table as it is; one that has no file yet is empty."""
        if feed in refresh.before:
            refresh.keep(feed)
            return
        columns = ", ".join(f"{c} string" for c in (*feeds.expected_columns(feed), "_source_file"))
        refresh.update(R.BRONZE, feed, refresh.spark.createDataFrame([], f"{columns}, _ingest_ts timestamp"))

    def add_history(self, spark: SparkSession, feed: str, paths: str | list[str]) -> None:
        """Loads CSV files of any size, which share one header, from outside the landing folder, once.

        Deliveries in the landing folder are read whole, each as one text; use this for larger ones."""
        refresh = Refresh(spark, self.warehouse.store)
        for name in raw.RAW_TABLES:
            if name == feed:
                refresh.update(R.BRONZE, feed, ingest.read_csv(spark, paths))
            else:
                self.leave(refresh, name)
        R.carry_added(refresh)
        refresh.commit()
        self.warehouse.expose(spark)

    def run(self, spark: SparkSession) -> DataFrame:
        """One load of what is new. Returns, per table, the files added and the rows held."""
        refresh = self.ingest(spark)
        R.carry_added(refresh)
        refresh.commit()
        self.warehouse.expose(spark)
        self.merge(spark)
        rows = []
        for feed in raw.RAW_TABLES:
            version = refresh.after[feed]
            files = self.warehouse.store.read(spark, version.added).select(F.count_distinct("_source_file")).first()[0] if version.added else 0
            rows.append((R.BRONZE, feed, files, version.rows))
        rows += [(layer, name, None, refresh.after[name].rows) for layer, name, _ in R.DERIVED]
        return spark.createDataFrame(rows, RUN_SCHEMA)

    def merge(self, spark: SparkSession) -> dict[str, int]:
        """Merges small files of the raw tables. Returns the number of files of each."""
        return {feed: merge_small_parts(spark, self.warehouse.store, feed) for feed in raw.RAW_TABLES}


def load_csv_to_facts_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Loads the files of ``csv_files.parquet`` into the tables under ``root``, or new ones; returns the measurement fact."""
    load = Load(raw.stream_source(data_dir, raw.CSV_FILES), root or work_dir(spark, "load_csv_to_facts"), ingest.FILE_TABLE)
    load.run(spark)
    return load.warehouse.table(spark, star.FACT_MEASUREMENTS)

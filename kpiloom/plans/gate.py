"""A load that holds back files with too many faulty records.

``GatedLoad`` reads new CSV deliveries as ``Load`` does, but into a waiting area first. Each
file is judged once: a record is faulty if it has no id, or in a fact feed no date that can be
read. Files up to ``most_failed`` of whose records are faulty go on to the raw tables, and from
there to clean tables, dimensions and facts. The others wait until ``release`` lets them through.

Which files are loaded is read from the raw tables themselves. So a run that stopped halfway
can be started again, and no file is loaded twice or forgotten. Use either ``Load`` or
``GatedLoad`` for the tables of one root folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.plans import clean as C
from kpiloom.plans import refresh as R
from kpiloom.plans import star
from kpiloom.plans.load import Load
from kpiloom.session import work_dir
from kpiloom.sinks.store import Refresh
from kpiloom.sources import ingest, raw

#: The date that a record of each fact feed must have.
DATES = {C.MEASUREMENTS.raw_table: "measurement_date", C.SURVEYS.raw_table: "survey_date", C.TRAININGS.raw_table: "start_date"}
FILE = ["feed", "_source_file"]
JUDGED = "feed string, _source_file string, records bigint, failed bigint, with_id bigint, _batch int"


@dataclass(frozen=True)
class GatedLoad:
    """A load and the share of faulty records from which on a file is held back."""

    load: Load
    most_failed: float = 0.08

    @property
    def waiting(self) -> ingest.FeedIngest:
        """The ingest into the waiting area."""
        root = f"{self.load.root}/waiting"
        plain = self.load.feed_ingest
        return ingest.FeedIngest(plain.landing, root, f"{root}/state", plain.glob, plain.form, plain.expected)

    def _arrived(self, spark: SparkSession, table: C.CleanTable) -> DataFrame | None:
        read = spark.read.option("mergeSchema", "true")
        rows = raw.if_written(lambda: read.parquet(f"{self.waiting.raw_root}/{table.raw_table}.parquet"))
        return None if rows is None else R.with_clean_columns(table.raw_table, rows)

    def judged(self, spark: SparkSession) -> DataFrame:
        """Records of each file that has any, and how many of them are faulty and have an id."""
        stored = raw.if_written(lambda: spark.read.schema(JUDGED).parquet(f"{self.waiting.state_root}/judged"))
        return spark.createDataFrame([], JUDGED) if stored is None else stored

    def _judge(self, spark: SparkSession) -> None:
        """Counts the faulty records of files that arrived since the last run."""
        known = self.judged(spark).select("feed", "_batch").distinct()
        reports = []
        for table in C.CLEAN_TABLES:
            rows = self._arrived(spark, table)
            if rows is None:
                continue
            new = rows.join(known.filter(F.col("feed") == table.raw_table), "_batch", "left_anti")
            has_id = F.col(table.columns[0][0]).isNotNull()
            good = has_id & F.col(DATES[table.raw_table]).isNotNull() if table.raw_table in DATES else has_id
            counts = [F.count(F.lit(1)).alias("records"), F.count_if(~good).alias("failed"), F.count_if(has_id).alias("with_id")]
            files = C.standardize(new, table, ("_source_file", "_batch")).groupBy("_source_file", "_batch").agg(*counts)
            reports.append(files.select(F.lit(table.raw_table).alias("feed"), "_source_file", "records", "failed", "with_id", "_batch"))
        if reports:
            reduce(DataFrame.union, reports).write.mode("append").parquet(f"{self.waiting.state_root}/judged")

    def _let_through(self, spark: SparkSession, wanted: Column) -> None:
        """Loads the waiting files that meet ``wanted``, and brings all tables up to date with them."""
        refresh = Refresh(spark, self.load.warehouse.store)
        chosen = self.judged(spark).filter(wanted)
        for table in C.CLEAN_TABLES:
            name = table.raw_table
            files = chosen.filter(F.col("feed") == name).select("_batch", "_source_file")
            if name in refresh.before:
                files = files.join(refresh.read(name).select("_source_file").distinct(), "_source_file", "left_anti")
            if files.isEmpty():
                self.load.leave(refresh, name)
            else:
                rows = self._arrived(spark, table).join(files, ["_batch", "_source_file"], "left_semi")
                refresh.update(R.BRONZE, name, rows.drop("_batch"))
        R.carry_added(refresh)
        refresh.commit()
        self.load.warehouse.expose(spark)
        self.load.merge(spark)

    def run(self, spark: SparkSession) -> None:
        """Reads new files, judges them and loads those that are good enough."""
        self.waiting.run(spark)
        self._judge(spark)
        self._let_through(spark, F.col("failed") <= self.most_failed * F.col("records"))

    def release(self, spark: SparkSession, *paths: str) -> None:
        """Loads files that were held back: those at ``paths``, or all."""
        self._let_through(spark, F.col("_source_file").isin(*paths) if paths else F.lit(True))

    def report(self, spark: SparkSession) -> DataFrame:
        """For each file with records: how many it has, how many are faulty, whether it is loaded, its rows in
        the clean table and, for facts, how many of these have no entity in the dimension."""
        wh = self.load.warehouse
        entities = wh.table(spark, star.DIM_ENTITIES).select("entity_id")
        loaded, unmatched = [], []
        for table in C.CLEAN_TABLES:
            rows = R.with_clean_columns(table.raw_table, wh.table(spark, table.raw_table))
            feed = F.lit(table.raw_table).alias("feed")
            loaded.append(rows.select(feed, "_source_file").distinct())
            if table.raw_table in DATES:
                kept = C.standardize(rows, table, ("_source_file",)).filter(F.col(table.columns[0][0]).isNotNull())
                counts = kept.groupBy("_source_file", "entity_id").agg(F.count(F.lit(1)).alias("n"))
                unmatched.append(counts.join(entities, "entity_id", "left_anti").groupBy(feed, "_source_file").agg(F.sum("n").alias("unmatched")))
        files = self.judged(spark).join(reduce(DataFrame.union, loaded).withColumn("_in", F.lit(True)), FILE, "left")
        files = files.join(reduce(DataFrame.union, unmatched), FILE, "left").withColumn("loaded", F.col("_in").isNotNull())
        return files.select(
            F.col("_source_file").alias("file_path"), "feed", "records", "failed", "loaded",
            F.when(F.col("loaded"), F.col("with_id")).otherwise(0).alias("clean_rows"),
            F.when(F.col("loaded") & F.col("feed").isin(*DATES), F.coalesce("unmatched", F.lit(0))).alias("unmatched"),
        )


def gated_load_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Loads the files of ``csv_files.parquet`` that are good enough; returns one row for every file, empty ones too."""
    landing = raw.stream_source(data_dir, raw.CSV_FILES)
    gate = GatedLoad(Load(landing, root or work_dir(spark, "gated_load"), ingest.FILE_TABLE))
    gate.run(spark)
    files = raw.read_table(spark, data_dir, raw.CSV_FILES).select("file_path", "feed")
    none = F.lit(0).cast("long")
    return files.join(gate.report(spark), ["file_path", "feed"], "left").select(
        "file_path", "feed",
        *[F.coalesce(c, none).alias(c) for c in ("records", "failed")],
        F.coalesce("loaded", F.lit(True)).alias("loaded"),
        F.coalesce("clean_rows", none).alias("clean_rows"),
        F.when(F.col("records").isNull() & F.col("feed").isin(*DATES), none).otherwise(F.col("unmatched")).alias("unmatched"),
    )

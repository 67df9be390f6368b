"""Raw-layer ingest of CSV deliveries.

Deliveries arrive in a landing folder in one of three forms (``FeedIngest.form``):

* ``CSV_FOLDER``: CSV files, each somewhere below a folder named after its feed;
* ``FILE_TABLE``: Parquet tables of whole files (file_path, feed, file_modified_ts, content);
* ``LINE_TABLE``: Parquet tables of lines (file_path, line_number, feed,
  file_modified_ts, line), all lines of a delivery in one Parquet file.

``FeedIngest`` reads the landing folder with Structured Streaming:

* the file source's checkpoint remembers which files were read, so each file is
  read exactly once over any number of runs, stops and restarts;
* ``_ingest_ts`` is the arrival time of a whole file, and for lines
  ``current_timestamp()`` of the streaming plan, which Spark fixes per micro-batch
  and keeps when a batch is replayed;
* each micro-batch parses its files, extends each feed's remembered schema with
  new header names (and types inferred from their first file), and writes the
  records of every feed into a folder named by the batch id, overwriting on
  replay, so a replayed batch never duplicates rows.

Raw tables keep values as delivered text, bound to columns by header name, plus
``_ingest_ts`` and ``_source_file``. Column names are the header names; names that
differ only in case get a number (``schema.stored_names``), blank names are left out.
What an earlier batch stored keeps its name and type when an older file arrives late.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from kpiloom.sources import csv_blocks, csv_lines, schema
from kpiloom.sources.raw import RAW_TABLES, if_written

LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_number", LongType()),
        StructField("feed", StringType()),
        StructField("file_modified_ts", TimestampType()),
        StructField("line", StringType()),
    ]
)

FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("feed", StringType()),
        StructField("file_modified_ts", TimestampType()),
        StructField("content", StringType()),
    ]
)

CSV_FOLDER, FILE_TABLE, LINE_TABLE = "csv folder", "file table", "line table"

KEEP = ("feed", "file_modified_ts")
ENTRY_COLUMNS = ("feed", "column_name", "first_ts", "first_file", "first_pos", "data_type")
# Names that raw tables and the reading of records use themselves.
RESERVED = ("_ingest_ts", "_source_file", "_batch", "file_path", "record_number")


def quoted(name: str) -> str:
    """A column name for Spark, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def feed_in_path(path: Column) -> Column:
    """The innermost folder of a path that is named after a feed; any other path stops the job."""
    feed = F.regexp_extract(path, f".*/({'|'.join(RAW_TABLES)})/", 1)
    return F.when(feed == "", F.raise_error(F.concat(F.lit("no feed folder above "), path))).otherwise(feed)


def parse_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    return csv_lines.parse(lines.select(*LINES_SCHEMA.names, *extra), KEEP + extra)


def schema_entries(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Schema entries (first appearance and inferred type) seen in one set of files."""
    evolved = schema.evolve(headers)
    types = schema.infer_types(evolved, schema.long_fields(headers, data))
    return evolved.join(types, ["feed", "column_name"]).select(*ENTRY_COLUMNS)


def current_schema(entries: DataFrame) -> DataFrame:
    """Merge remembered entries: the batch that first stored a name keeps its type and place."""
    return schema.merge_schemas(entries, carry=("data_type",), since=("_batch",))


def bind_feed(
    headers: DataFrame, data: DataFrame, feed: str, columns: list[str], extra: tuple[str, ...] = (),
    stored: list[str] | None = None,
) -> DataFrame:
    """Records of one feed as text columns in schema order, with their source file."""
    stored = stored or columns
    h = headers.filter(F.col("feed") == feed)
    d = data.filter(F.col("feed") == feed)
    rows = csv_lines.bind(h, d, columns, extra, stored)
    return rows.select(*[quoted(c) for c in stored], *extra, F.col("file_path").alias("_source_file"))


def raw_feed(spark: SparkSession, lines: DataFrame, feed: str, expected: tuple[str, ...] = ()) -> DataFrame:
    """Batch form: the raw table of one feed from all its delivered lines, stamped by this run.

    ``expected`` names the columns the table has before any file of the feed has
    arrived (for example those the clean layer reads), so an empty feed still
    yields a table downstream jobs can select from."""
    lines = lines.filter(F.col("feed") == feed)
    headers, data = parse_lines(lines)
    names = schema.column_names(spark, schema.evolve(headers), feed) or list(expected)
    stored = schema.stored_names(names, RESERVED, expected)
    return bind_feed(headers, data, feed, names, stored=stored).withColumn("_ingest_ts", F.current_timestamp())


@dataclass(frozen=True)
class FeedIngest:
    """Incremental ingest of a landing folder of deliveries into raw tables.

    ``raw_root/<feed>.parquet/_batch=<id>/`` holds the records of one micro-batch;
    ``state_root`` holds the stream checkpoint and the remembered schema entries.
    ``expected`` names, per feed, columns that keep their exact name whatever else
    a header holds, and that the raw table has even before a file brings them.
    """

    landing: str
    raw_root: str
    state_root: str
    glob: str | None = None
    form: str = LINE_TABLE
    expected: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def schema_path(self) -> str:
        return f"{self.state_root}/schema"

    def remembered(self, spark: SparkSession) -> DataFrame | None:
        stored = if_written(lambda: spark.read.parquet(self.schema_path))
        return None if stored is None else stored.select(*ENTRY_COLUMNS, "_batch")

    def feed_schema(self, spark: SparkSession) -> DataFrame:
        entries = self.remembered(spark)
        if entries is None:
            return spark.createDataFrame([], "feed string, column_name string, data_type string, position int")
        return current_schema(entries)

    def _layout(self, entries: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
        """Per feed the (header name, stored name, type) of each column, in schema order."""
        found: dict[str, list] = {}
        for r in entries.orderBy("feed", "position").collect():
            found.setdefault(r["feed"], []).append((r["column_name"], r["data_type"]))
        return {
            feed: [(n, s, t) for (n, t), s in zip(
                columns, schema.stored_names([n for n, _ in columns], RESERVED, self.expected.get(feed, ())))]
            for feed, columns in found.items()
        }

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        if self.form != LINE_TABLE:
            batch = csv_lines.file_lines(batch, (*KEEP, "_ingest_ts"))
        headers, data = parse_lines(batch, ("_ingest_ts",))
        headers, data = headers.cache(), data.cache()
        try:
            headless = data.join(headers, "file_path", "left_anti").select("file_path").first()
            if headless:
                raise ValueError(f"lines without their header line, land the whole delivery together: {headless[0]}")
            new_entries = schema_entries(headers, data)
            new_entries.write.mode("overwrite").parquet(f"{self.schema_path}/_batch={batch_id}")
            merged = current_schema(self.remembered(spark))
            present = headers.select("feed").distinct()
            layout = self._layout(merged.join(present, "feed", "left_semi"))

            def write_feed(feed: str, columns: list) -> None:
                rows = bind_feed(headers, data, feed, [n for n, _, _ in columns], ("_ingest_ts",),
                                 [s for _, s, _ in columns])
                rows.write.mode("overwrite").parquet(f"{self.raw_root}/{feed}.parquet/_batch={batch_id}")
                self._write_typed(spark, rows, feed, [(s, t) for _, s, t in columns], batch_id)

            # feeds are independent: their writes run as concurrent Spark jobs
            with ThreadPoolExecutor(max_workers=max(1, len(layout))) as pool:
                for f in [pool.submit(write_feed, feed, columns) for feed, columns in layout.items()]:
                    f.result()
        finally:
            headers.unpersist()
            data.unpersist()

    def _write_typed(self, spark: SparkSession, rows: DataFrame, feed: str, columns: list, batch_id: int) -> None:
        """The typed raw table: each column cast to the type it was given when first
        ingested, values that do not fit stored as NULL and counted per column."""
        obs = Observation(f"drift_{feed}_{batch_id}")
        drifted = [
            F.count_if(F.col(quoted(n)).isNotNull() & ~schema.fits(F.col(quoted(n)), t)).alias(n) for n, t in columns if t != schema.STRING
        ]
        text = rows.observe(obs, *drifted) if drifted else rows
        typed = text.select(*[schema.typed_column(F.col(quoted(n)), t).alias(n) for n, t in columns], "_ingest_ts", "_source_file")
        typed.write.mode("overwrite").parquet(f"{self.typed_root}/{feed}.parquet/_batch={batch_id}")
        if drifted:
            counts = [(name, int(value)) for name, value in obs.get.items()]
            spark.createDataFrame(counts, "column_name string, drifted bigint").write.mode(
                "overwrite"
            ).parquet(f"{self.state_root}/drift/feed={feed}/_batch={batch_id}")

    @property
    def typed_root(self) -> str:
        return f"{self.raw_root}/_typed"

    def register(self, spark: SparkSession, database: str) -> list[str]:
        """Expose every ingested feed as a catalog table tagged as the raw layer.

        Tables are external: re-creating one picks up columns added by later
        deliveries and never touches the data."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        names = []
        for feed in [r["feed"] for r in self.feed_schema(spark).select("feed").distinct().collect()]:
            table = f"{database}.{feed}"
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(
                f"CREATE TABLE {table} USING parquet OPTIONS (mergeSchema 'true') "
                f"LOCATION '{self.raw_root}/{feed}.parquet' "
                f"COMMENT 'Raw {feed} records as delivered, one batch folder per ingest micro-batch' "
                "TBLPROPERTIES ('layer'='bronze', 'quality'='bronze')"
            )
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            names.append(table)
        return names

    def drift_counts(self, spark: SparkSession) -> DataFrame:
        """Values stored as NULL in the typed raw tables, per feed and column."""
        drift = spark.read.parquet(f"{self.state_root}/drift").drop("_batch")
        return drift.groupBy("feed", "column_name").agg(
            F.sum("drifted").alias("drifted")
        )

    def run(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> None:
        """Read every landing file not read before, then stop (``availableNow``)."""
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.form == CSV_FOLDER:
            # a delivery is read whole by one task, as its quoted fields may span lines
            files = reader.option("recursiveFileLookup", "true").text(self.landing, wholetext=True)
            stream = files.select(
                F.col("_metadata.file_path").alias("file_path"),
                feed_in_path(F.col("_metadata.file_path")).alias("feed"),
                F.col("_metadata.file_modification_time").alias("file_modified_ts"),
                F.col("value").alias("content"),
            ).withColumn("_ingest_ts", F.col("file_modified_ts"))
        elif self.form == FILE_TABLE:
            stream = reader.schema(FILES_SCHEMA).parquet(self.landing)
            stream = stream.withColumn("_ingest_ts", F.col("file_modified_ts"))
        else:
            stream = reader.schema(LINES_SCHEMA).parquet(self.landing)
            stream = stream.withColumn("_ingest_ts", F.current_timestamp())
        query = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.state_root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def raw_table(self, spark: SparkSession, feed: str) -> DataFrame:
        """The raw table of ``feed``: every batch, columns of the current schema and the
        expected ones (NULL where absent)."""
        entries = self.feed_schema(spark).filter(F.col("feed") == feed)
        names = [s for _, s, _ in self._layout(entries).get(feed, [])]
        names += [c for c in self.expected.get(feed, ()) if c not in names]
        df = spark.read.option("mergeSchema", "true").parquet(f"{self.raw_root}/{feed}.parquet")
        cols = [F.col(quoted(c)) if c in df.columns else F.lit(None).cast("string").alias(c) for c in names]
        return df.select(*cols, "_ingest_ts", "_source_file")


# Stands for a field without text, which tells it from an empty one in quotes.
NO_TEXT = "\x00"


def read_csv(spark: SparkSession, paths: str | list[str], block_bytes: int = csv_blocks.BLOCK_BYTES) -> DataFrame:
    """The records of CSV files that share one header, as text, with ``_ingest_ts`` and ``_source_file``.

    Many tasks share a file, so it may be larger than memory. Quoted fields keep their line breaks; an
    empty field is NULL, and an empty one in quotes is empty text."""
    options = {"multiLine": "true", "escape": '"', "lineSep": "\n", "nullValue": NO_TEXT, "emptyValue": ""}
    names = spark.read.options(header=True, **options).csv(paths).columns
    fields = F.from_csv("text", ", ".join(f"f{i} string" for i in range(len(names))), options)
    rows = csv_blocks.records(spark, paths, block_bytes).select(fields.alias("fields"), "modified", "file_path")
    return rows.select(
        *[F.col(f"fields.f{i}").alias(name) for i, name in enumerate(names)],
        F.timestamp_micros("modified").alias("_ingest_ts"), F.col("file_path").alias("_source_file"),
    )

"""Streaming jobs over raw tables that grow by deliveries.

Every job reads its raw table folder with the Parquet file source (the
checkpoint remembers which files were read) and writes with ``foreachBatch``
into a folder named by the micro-batch id, overwriting on replay, so a batch
that is re-run after a failure never duplicates rows. Jobs run with
``availableNow``: each run processes what has arrived and stops, and the next
run continues where the checkpoint left off.

* ``clean``: clean rows appended per batch, rule counts recorded per batch.
* ``enrich_surveys``: clean survey rows joined to the stored entity dimension
  (a stream-static left join: rows without a match are not held back).
* ``attainment``: a stateful streaming aggregation per (entity, month) in
  update mode; each batch upserts only the groups it changed into a result
  snapshot, so late measurements update their old months.
* ``dedup``: the first delivery of each measurement id passes; the earliest
  row of an id within a batch is chosen, then ids already passed are removed by
  an anti-join against the passed-id store, pruned to the batch's id range.
* ``rule_counts``: per-batch pass/fail counts of the measurement rules.
* ``upsert_dimension``: each batch's newest version per key merged into the
  stored dimension by stamp (replaying a batch changes nothing).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.operators.dimensional import latest_per_key
from kpiloom.operators.quality import observed_report, rule_report
from kpiloom.sources.raw import if_written
from kpiloom.plans import clean as C
from kpiloom.plans import star


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/_batch={batch_id}"


def _previous_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot written by an earlier micro-batch (None before the first)."""
    stored = if_written(lambda: spark.read.parquet(root))
    if stored is None:
        return None
    versions = stored.filter(F.col("_version") < batch_id)
    last = versions.agg(F.max("_version")).first()[0]
    return None if last is None else versions.filter(F.col("_version") == last).drop("_version")


@dataclass(frozen=True)
class StreamJob:
    """Source folder of a raw table, output root and checkpoint root."""

    source: str
    output: str
    state: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.source)

    def run(self, stream: DataFrame, handler, output_mode: str = "append") -> None:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self, spark: SparkSession, name: str = "data") -> DataFrame:
        return spark.read.parquet(f"{self.output}/{name}").drop("_batch")


def clean(spark: SparkSession, job: StreamJob, table: C.CleanTable, raw_schema) -> None:
    """Append cleaned rows per micro-batch and record that batch's rule counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"rules_{table.name}_{batch_id}")
        C.clean(batch, table, observation=obs).write.mode("overwrite").parquet(
            _batch_dir(f"{job.output}/data", batch_id)
        )
        observed_report(batch.sparkSession, obs, list(table.rules), table.name).write.mode("overwrite").parquet(
            _batch_dir(f"{job.output}/rule_counts", batch_id)
        )

    job.run(job.read(spark, raw_schema), handle)


def enrich_surveys(spark: SparkSession, job: StreamJob, raw_schema, dim_entities: DataFrame) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        star.fact_surveys(C.clean_surveys(batch), dim_entities).write.mode("overwrite").parquet(
            _batch_dir(f"{job.output}/data", batch_id)
        )

    job.run(job.read(spark, raw_schema), handle)


def attainment(spark: SparkSession, job: StreamJob, raw_schema) -> None:
    """Monthly attainment per entity kept current as measurements stream in."""
    m = C.clean_measurements(job.read(spark, raw_schema)).filter(F.col("on_target_flag").isNotNull())
    groups = m.groupBy("entity_id", "yyyymm").agg(
        F.count(F.lit(1)).alias("measured"), F.count_if(F.col("on_target_flag")).alias("on_target")
    )
    result = f"{job.output}/result"

    def handle(changed: DataFrame, batch_id: int) -> None:
        current = _previous_version(changed.sparkSession, result, batch_id)
        merged = changed if current is None else current.join(
            changed.select("entity_id", "yyyymm"),
            [current["entity_id"].eqNullSafe(changed["entity_id"]), current["yyyymm"].eqNullSafe(changed["yyyymm"])],
            "left_anti",
        ).unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{result}/_version={batch_id}")

    job.run(groups, handle, output_mode="update")


def attainment_result(spark: SparkSession, job: StreamJob) -> DataFrame:
    versions = spark.read.parquet(f"{job.output}/result")
    last = versions.agg(F.max("_version")).first()[0]
    out = versions.filter(F.col("_version") == last)
    return out.select(
        "entity_id", "yyyymm", "measured", "on_target",
        (F.lit(100.0) * F.col("on_target") / F.col("measured")).alias("attainment_pct"),
    )


def dedup(spark: SparkSession, job: StreamJob, raw_schema, key: str = "measurement_id",
          columns: tuple[str, ...] = ("measurement_id", "entity_id", "indicator_id", "measurement_date",
                                      "actual_value", "_ingest_ts", "_source_file")) -> None:
    passed_root = f"{job.output}/data"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.filter(F.col(key).isNotNull()).select(*columns)
        w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in ("_ingest_ts", *columns)])
        first = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r").cache()
        passed, fresh = if_written(lambda: s.read.parquet(passed_root)), first
        if passed is not None:
            low, high = first.agg(F.min(key), F.max(key)).first()
            earlier = passed.filter((F.col("_batch") < batch_id) & F.col(key).between(low, high)).select(key)
            fresh = first.join(earlier, key, "left_anti")
        fresh.write.mode("overwrite").parquet(_batch_dir(passed_root, batch_id))
        first.unpersist()

    job.run(job.read(spark, raw_schema), handle)


def rule_counts(spark: SparkSession, job: StreamJob, raw_schema, table: C.CleanTable = C.MEASUREMENTS) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rule_report(C.standardize(batch, table), list(table.rules), table.name).withColumn(
            "_rows", F.lit(1)
        ).write.mode("overwrite").parquet(_batch_dir(f"{job.output}/counts", batch_id))

    job.run(job.read(spark, raw_schema), handle)


def rule_totals(spark: SparkSession, job: StreamJob) -> DataFrame:
    counts = spark.read.parquet(f"{job.output}/counts")
    return counts.groupBy("rule", "action").agg(
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.count_distinct(F.when(F.col("passed") + F.col("failed") > 0, F.col("_batch"))).alias("batches"),
    )


def upsert_dimension(spark: SparkSession, job: StreamJob, raw_schema, table: C.CleanTable, key: str) -> None:
    dim_root = f"{job.output}/dimension"

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(C.clean(batch, table), key, star.STAMP)
        stored = _previous_version(batch.sparkSession, dim_root, batch_id)
        merged = newest if stored is None else latest_per_key(stored.unionByName(newest), key, star.STAMP)
        merged.write.mode("overwrite").parquet(f"{dim_root}/_version={batch_id}")

    job.run(job.read(spark, raw_schema), handle)


def dimension_result(spark: SparkSession, job: StreamJob) -> DataFrame:
    versions = spark.read.parquet(f"{job.output}/dimension")
    last = versions.agg(F.max("_version")).first()[0]
    return versions.filter(F.col("_version") == last).drop("_version", star.STAMP)


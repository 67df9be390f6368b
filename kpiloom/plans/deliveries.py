"""Repeated deliveries, master-data duplicates, outliers and broken references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.standardize import WHITE, strip_white
from kpiloom.operators.changes import PRINT, with_print
from kpiloom.operators.dimensional import lookup
from kpiloom.operators.quantiles import exact_median
from kpiloom.plans import _inputs as I
from kpiloom.plans import clean as C
from kpiloom.plans import star
from kpiloom.sources import raw

DEDUP_COLUMNS = (
    "measurement_id", "indicator_id", "entity_id", "measurement_date", "actual_value", "target_value", "status",
    "variance_pct_calc", "on_target_flag",
)


def dedup_measurements(raw_measurements: DataFrame) -> DataFrame:
    """The latest delivery of each measurement_id, cleaned, with its delivery count.

    Rows are cleaned first (narrow), then one aggregation per id keeps the row
    with the greatest (_ingest_ts, _source_file, values...) - a deterministic
    winner among same-stamp versions - and counts every delivery.
    """
    with_arrival = C.clean(raw_measurements, C.MEASUREMENTS, carry=("_ingest_ts", "_source_file"))
    rest = [c for c in DEDUP_COLUMNS if c != "measurement_id"]
    out = with_arrival.groupBy("measurement_id").agg(
        F.max(F.struct("_ingest_ts", "_source_file", *rest)).alias("_w"), F.count(F.lit(1)).alias("deliveries")
    )
    return out.select(
        "measurement_id", *[F.col(f"_w.{c}").alias(c) for c in rest], "_w._ingest_ts", "_w._source_file", "deliveries"
    )


def duplicate_measurements(raw_measurements: DataFrame) -> DataFrame:
    m = raw_measurements.filter(F.col("measurement_id").isNotNull())
    content = [c for c in m.columns if c not in ("_ingest_ts", "_source_file")]
    # a fingerprint stands for the content (stamp and file ignored), so that no whole row is shuffled
    delivered = ["measurement_id", *PRINT, "_ingest_ts", "_source_file"]
    rows = with_print(m, content).groupBy(*delivered).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = rows.groupBy("measurement_id").agg(
        F.sum("_copies").alias("deliveries"),
        F.count_distinct("_source_file").alias("files"),
        F.count_distinct(*PRINT).alias("versions"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return per_id.filter(F.col("deliveries") > 1).select(
        "measurement_id",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "files",
        "versions",
        (F.col("deliveries") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
        "first_ingest_ts",
        "last_ingest_ts",
    )


def name_key(name) -> F.Column:
    """Lower-cased name with every white-space run collapsed to one space and edges removed."""
    return F.lower(F.regexp_replace(strip_white(name), rf"{WHITE}+", " "))


def duplicate_entity_names(entities: DataFrame) -> DataFrame:
    d = entities.filter(F.col("entity_name_en").isNotNull()).select(
        name_key(F.col("entity_name_en")).alias("name_key"), "entity_id"
    ).distinct()
    out = d.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("entities"), F.array_sort(F.collect_list("entity_id")).alias("entity_ids")
    )
    return out.filter(F.col("entities") >= 2)


def measurement_anomalies(measurements: DataFrame, min_rows: int = 10, cutoff: float = 3.5) -> DataFrame:
    """Rows whose robust z-score 0.6745 * (x - median) / MAD exceeds ``cutoff``,
    per indicator with at least ``min_rows`` values and a non-zero MAD."""
    m = measurements.filter(F.col("indicator_id").isNotNull() & F.col("actual_value").isNotNull())
    counted = m.groupBy("indicator_id", "actual_value").agg(F.count(F.lit(1)).alias("times"))
    times = F.col("times")
    med = exact_median(counted, ["indicator_id"], "actual_value", "median", times).filter(F.col("n") >= min_rows)
    dev = counted.join(med.select("indicator_id", "median"), "indicator_id")
    dev = dev.withColumn("_absdev", F.abs(F.col("actual_value") - F.col("median")))
    mad = exact_median(dev, ["indicator_id"], "_absdev", "mad", times).filter(F.col("mad") != 0)
    stats = med.select("indicator_id", "median").join(mad.select("indicator_id", "mad"), "indicator_id")
    scored = m.join(stats, "indicator_id").withColumn(
        "robust_z", F.lit(0.6745) * (F.col("actual_value") - F.col("median")) / F.col("mad")
    )
    return scored.filter(F.abs("robust_z") > cutoff).select(
        "measurement_id", "indicator_id", "entity_id", "measurement_date", "actual_value", "median", "mad", "robust_z"
    )


def orphan_keys(measurements: DataFrame, surveys: DataFrame, trainings: DataFrame, entities: DataFrame,
                indicators: DataFrame) -> DataFrame:
    """Fact keys with no dimension row (NULL keys included), aggregated per key
    value before the anti-join so only distinct keys meet the dimension."""
    checks = [
        (star.FACT_MEASUREMENTS, measurements, "entity_id", entities, "measurement_date"),
        (star.FACT_MEASUREMENTS, measurements, "indicator_id", indicators, "measurement_date"),
        (star.FACT_SURVEYS, surveys, "entity_id", entities, "survey_date"),
        (star.FACT_TRAININGS, trainings, "entity_id", entities, "start_date"),
    ]
    frames = []
    for fact, df, key, dim, date in checks:
        per_key = df.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date")
        )
        keys = dim.select(F.col(key).alias("key_value"))
        orphans = per_key.join(keys, "key_value", "left_anti")
        frames.append(
            orphans.select(
                F.lit(fact).alias("fact_table"), F.lit(key).alias("key_column"), "key_value", "rows", "first_date",
                "last_date",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def entity_scorecard(entities: DataFrame, measurements: DataFrame, surveys: DataFrame,
                     trainings: DataFrame) -> DataFrame:
    """One row per dimension entity; each fact is aggregated per entity first."""
    m = measurements.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count_distinct("indicator_id").alias("indicators_measured"),
        F.count_if(F.col("on_target_flag")).alias("_on"),
        F.count("on_target_flag").alias("_flagged"),
    )
    s = surveys.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg("overall_satisfaction_score").alias("avg_overall_satisfaction"),
        F.count_if(F.col("would_recommend_flag")).alias("_yes"),
        F.count("would_recommend_flag").alias("_answered"),
    )
    rated = F.col("completed").isNotNull() & F.col("participants").isNotNull() & (F.col("participants") > 0)
    t = trainings.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("trainings"),
        F.sum(F.when(rated, F.col("completed"))).alias("_c"),
        F.sum(F.when(rated, F.col("participants"))).alias("_p"),
        F.sum("total_training_cost").alias("total_training_cost"),
    )
    card = entities.select("entity_id", "entity_name_en", "sector", "region")
    card = lookup(lookup(lookup(card, m, "entity_id"), s, "entity_id"), t, "entity_id")
    return card.select(
        "entity_id",
        "entity_name_en",
        "sector",
        "region",
        F.coalesce("indicators_measured", F.lit(0)).cast("bigint").alias("indicators_measured"),
        F.when(F.col("_flagged") > 0, F.lit(100.0) * F.col("_on") / F.col("_flagged")).alias("attainment_pct"),
        F.coalesce("surveys", F.lit(0)).cast("bigint").alias("surveys"),
        "avg_overall_satisfaction",
        F.when(F.col("_answered") > 0, F.col("_yes") / F.col("_answered")).alias("recommend_rate"),
        F.coalesce("trainings", F.lit(0)).cast("bigint").alias("trainings"),
        F.when(F.col("_p").isNotNull(), F.col("_c") / F.col("_p")).alias("completion_rate"),
        "total_training_cost",
    )


def dedup_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_measurements(raw.read_table(spark, data_dir, raw.MEASUREMENTS))


def duplicate_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_measurements(raw.read_table(spark, data_dir, raw.MEASUREMENTS))


def duplicate_entity_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_entity_names(I.entity_dim(spark, data_dir))


def measurement_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurement_anomalies(I.measurements(spark, data_dir))


def orphan_keys_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_keys(
        I.measurements(spark, data_dir), I.surveys(spark, data_dir), I.trainings(spark, data_dir),
        I.entity_dim(spark, data_dir), I.indicator_dim(spark, data_dir),
    )


def entity_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_scorecard(
        I.entity_dim(spark, data_dir), I.measurements(spark, data_dir), I.surveys(spark, data_dir),
        I.trainings(spark, data_dir),
    )

"""Monitoring and data-quality reports over the raw and clean layers: arrival
lag, freshness, column profiles, text hygiene, unparseable values, schema
pre-flight checks and rejected rows.

Profiles that need exact distinct counts over many columns reshape the table to
(column, value) pairs and aggregate those, instead of one COUNT(DISTINCT) per
column (which Spark would run as one data copy per column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, StringType, TimestampType

from kpiloom.functions.measures import utc_date
from kpiloom.functions.standardize import WHITE, as_date, as_double
from kpiloom.plans import _inputs as I
from kpiloom.plans import clean as C
from kpiloom.sources import raw

# Business date of each fact feed.
BUSINESS_DATE = {raw.MEASUREMENTS: "measurement_date", raw.SURVEYS: "survey_date", raw.TRAININGS: "start_date"}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _business_date(df: DataFrame, table: str) -> Column:
    name = BUSINESS_DATE[table]
    return as_date(name, df.schema[name].dataType)


def late_arrivals(measurements_raw: DataFrame, threshold_days: int = 90) -> DataFrame:
    m = measurements_raw.filter(F.col("measurement_id").isNotNull() & F.col("measurement_date").isNotNull())
    m = m.withColumn("lag_days", F.datediff(utc_date("_ingest_ts"), F.col("measurement_date")))
    late = m.filter(F.col("lag_days") > threshold_days)
    return late.groupBy(
        F.col("entity_id").cast("string").alias("entity_id"),
        F.date_format(utc_date("_ingest_ts"), "yyyy-MM").alias("arrival_month"),
    ).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.min("measurement_date").alias("oldest_date"),
    )


def feed_freshness(raws: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in raw.RAW_TABLES:
        df = raws[name]
        bdate = _business_date(df, name) if name in BUSINESS_DATE else F.lit(None).cast("date")
        per_stamp = df.groupBy("_ingest_ts").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(bdate).alias("bdate"),
        )
        files = df.agg(F.count_distinct("_source_file").alias("files"))
        summary = per_stamp.agg(
            F.sum("rows").alias("rows"),
            F.min("_ingest_ts").alias("first_ingest_ts"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
            F.max_by("rows", "_ingest_ts").alias("last_delivery_rows"),
            F.max("bdate").alias("last_business_date"),
        )
        # Both sides are global aggregates of exactly one row each.
        frames.append(
            summary.crossJoin(files).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint").alias("rows"),
                "files",
                "first_ingest_ts",
                "last_ingest_ts",
                F.col("last_delivery_rows").cast("bigint").alias("last_delivery_rows"),
                "last_business_date",
            )
        )
    return _union(frames)


def _as_value(df: DataFrame, name: str) -> Column:
    """A column as comparable text for profiling: equal values give equal text
    (-0.0 is read as 0.0; every NaN becomes the single text 'NaN'; stamps count in
    microseconds, as local times repeat when clocks change)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampType):
        c = F.unix_micros(c)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """rows, nulls, exact distinct non-NULL values and blank texts per raw column.

    Every table becomes (table, column, value) pairs; one aggregation over the
    union (partially combined in every task) keeps one row per distinct value of
    each column, and a second, tiny one sums those per column."""
    frames = []
    for name in raw.RAW_TABLES:
        df = raws[name]
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        _as_value(df, f.name).alias("value"),
                        F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                    )
                    for f in df.schema.fields
                ]
            )
        )
        frames.append(df.select(F.lit(name).alias("table_name"), pairs.alias("p")).select("table_name", "p.*"))
    per_value = _union(frames).groupBy("table_name", "column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n")
    )
    blank = F.col("is_text") & F.col("value").rlike(rf"^{WHITE}*$")
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank"),
    )
    return per_col.select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("blank").cast("bigint").alias("blank"),
    )


def ingest_lag_quantiles(raws: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    frames = []
    for name in (raw.MEASUREMENTS, raw.SURVEYS, raw.TRAININGS):
        df = raws[name]
        lag = F.datediff(utc_date("_ingest_ts"), _business_date(df, name))
        lags = df.select(lag.alias("lag_days")).filter(F.col("lag_days").isNotNull())
        q = lags.agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        frames.append(
            q.select(
                F.lit(name).alias("table_name"),
                "rows",
                F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"),
                F.col("q")[2].cast("int").alias("p99"),
            )
        )
    return _union(frames)


def _key_like(name: str) -> bool:
    return name.endswith("_id")


def text_hygiene(cleans: dict[str, DataFrame]) -> DataFrame:
    """Per trimmed text column of each clean table: values, edge white space,
    blanks and case variants, from per-value counts."""
    frames = []
    for table in C.CLEAN_TABLES:
        df = cleans[table.name]
        text_cols = [out for out, _, how in table.columns if how in (C.TEXT, C.LOWER) and not _key_like(out)]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols]))
        values = df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
        per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        edge = F.col("value").rlike(rf"^{WHITE}|{WHITE}$")
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("values"),
            F.sum(F.when(edge, F.col("n")).otherwise(0)).alias("edge_whitespace"),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("blank"),
            F.count(F.lit(1)).alias("distinct_values"),
        )
        lowered = (
            per_value.select("column_name", F.lower("value").alias("lv"))
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_lower"))
        )
        out = per_col.join(lowered, "column_name")
        frames.append(
            out.select(
                F.lit(table.name).alias("table_name"),
                "column_name",
                F.col("values").cast("bigint").alias("values"),
                F.col("edge_whitespace").cast("bigint").alias("edge_whitespace"),
                F.col("blank").cast("bigint").alias("blank"),
                (F.col("distinct_values") - F.col("distinct_lower")).cast("bigint").alias("case_variants"),
            )
        )
    return _union(frames)


# Raw text columns the clean layer converts, per raw table: (column, conversion).
CONVERTED_TEXT = {
    raw.MEASUREMENTS: (("actual_value", C.DOUBLE),),
    raw.SURVEYS: (("communication_score", C.DOUBLE), ("survey_date", C.DATE)),
}


def unparseable_values(raws: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, columns in CONVERTED_TEXT.items():
        table = next(t for t in C.CLEAN_TABLES if t.raw_table == name)
        key = table.columns[0][1]
        df = raws[name].filter(F.col(key).isNotNull())
        for column, how in columns:
            dtype = df.schema[column].dataType
            if not isinstance(dtype, StringType):
                continue
            converted = as_double(column, dtype) if how == C.DOUBLE else as_date(column, dtype)
            bad = df.filter(F.col(column).isNotNull() & converted.isNull())
            frames.append(
                bad.groupBy(F.col(column).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "occurrences")
            )
    return _union(frames)


def _accepts(how: str, dtype) -> bool:
    if how in (C.TEXT, C.LOWER, C.KEY, C.FLAG):
        return True
    if how in (C.DOUBLE, C.SCORE):
        return isinstance(dtype, (NumericType, StringType))
    if how == C.DATE:
        return isinstance(dtype, (DateType, StringType))
    if how == C.KEEP:
        return isinstance(dtype, TimestampType)
    return False


def schema_check_rows(schemas: dict[str, object]) -> list[tuple]:
    """(table_name, column_name, present, raw_type, ok) for every column a clean table reads."""
    rows = []
    for table in C.CLEAN_TABLES:
        schema = schemas[table.raw_table]
        fields = {f.name: f.dataType for f in schema.fields}
        for _, src, how in table.columns:
            dtype = fields.get(src)
            present = dtype is not None
            rows.append(
                (table.raw_table, src, present, dtype.simpleString() if present else None, present and _accepts(how, dtype))
            )
    return rows


def raw_schema_check(spark: SparkSession, raws: dict[str, DataFrame]) -> DataFrame:
    """Pre-flight check of the raw schemas (metadata only, no data is read)."""
    rows = schema_check_rows({name: df.schema for name, df in raws.items()})
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, raw_type string, ok boolean"
    )


def assert_schemas(raws: dict[str, DataFrame]) -> None:
    """Stop before any write when a raw table lacks a column the clean layer needs."""
    bad = [r for r in schema_check_rows({n: df.schema for n, df in raws.items()}) if not r[4]]
    if bad:
        raise ValueError(f"raw tables cannot feed the clean layer: {bad}")


def rejected_rows(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw rows each table's drop rule removes, all columns kept."""
    out = {}
    for table in C.CLEAN_TABLES:
        key = table.columns[0][1]
        out[table.raw_table] = raws[table.raw_table].filter(F.col(key).isNull())
    return out


def quarantine_summary(raws: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in C.CLEAN_TABLES:
        key = table.columns[0][1]
        rule = table.rules[0].name
        rej = raws[table.raw_table].filter(F.col(key).isNull())
        frames.append(
            rej.groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("rejected"), F.min("_ingest_ts").alias("first_ingest_ts"))
            .select(
                F.lit(table.raw_table).alias("table_name"), "_source_file", F.lit(rule).alias("rule"), "rejected",
                "first_ingest_ts",
            )
        )
    return _union(frames)


def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: raw.read_table(spark, data_dir, name) for name in raw.RAW_TABLES}


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(raw.read_table(spark, data_dir, raw.MEASUREMENTS))


def feed_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_freshness(_raws(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_raws(spark, data_dir))


def ingest_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_lag_quantiles(_raws(spark, data_dir))


def text_hygiene_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_hygiene({t.name: I.clean_table(spark, data_dir, t) for t in C.CLEAN_TABLES})


def unparseable_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparseable_values(_raws(spark, data_dir))


def raw_schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_schema_check(spark, _raws(spark, data_dir))


def quarantine_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(_raws(spark, data_dir))

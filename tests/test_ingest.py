"""Schema evolution, type inference, drift and incremental streaming ingest."""

from __future__ import annotations

import datetime as dt
import os

import pyspark.sql.functions as F
import pytest
from kpiloom.sources import ingest


def delivery(path, feed, ts, lines):
    return [(path, i + 1, feed, ts, line) for i, line in enumerate(lines)]


T = [dt.datetime(2024, 1, d) for d in range(1, 6)]

# made-up deliveries of one feed: a new column, a reordered header, a stray text value
DELIVERIES = [
    delivery("in/a.csv", "f", T[0], ["k,v,d", "1,10,2024-01-01", "2,11,2024-01-02"]),
    delivery("in/b.csv", "f", T[1], ["k,v,d,n", "3,12,2024-01-03,x"]),
    delivery("in/c.csv", "f", T[2], ["d,v,k", "2024-01-04,oops,4", "2024-01-05,14,5", ""]),
    delivery("in/d.csv", "g", T[0], ["flag,amount", "true,1.5", "FALSE,2"]),
]


def lines_df(spark, deliveries):
    rows = [r for d in deliveries for r in d]
    return spark.createDataFrame(rows, ingest.LINES_SCHEMA)


def test_incremental_ingest_reads_each_file_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    job = ingest.FeedIngest(landing=landing, raw_root=f"{out}/raw", state_root=f"{out}/state")

    def land(deliveries):
        lines_df(spark, deliveries).repartition("file_path").write.mode("append").parquet(landing)

    land(DELIVERIES[:1])
    job.run(spark)
    job.run(spark)  # no new files: nothing changes
    land(DELIVERIES[1:])
    job.run(spark, max_files_per_trigger=1)
    job.run(spark)
    table = job.raw_table(spark, "f")
    assert table.columns == ["k", "v", "d", "n", "_ingest_ts", "_source_file"]
    per_file = {r._source_file: (r.n, r.stamps) for r in table.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("_ingest_ts").alias("stamps")).collect()}
    assert per_file == {"in/a.csv": (2, 1), "in/b.csv": (1, 1), "in/c.csv": (2, 1)}
    rows = sorted((r.k, r.v, r.n) for r in table.collect())
    assert rows == [("1", "10", None), ("2", "11", None), ("3", "12", "x"), ("4", "oops", None), ("5", "14", None)]
    first, later = [r[0] for r in table.filter("k IN ('1', '3')").orderBy("k").select("_ingest_ts").collect()]
    assert first < later
    schema = {(r.feed, r.column_name): (r.position, r.data_type) for r in job.feed_schema(spark).collect()}
    assert schema[("f", "n")] == (4, "string") and schema[("f", "k")] == (1, "bigint")


def test_typed_tables_and_registration(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    job = ingest.FeedIngest(landing=landing, raw_root=f"{out}/raw", state_root=f"{out}/state")
    lines_df(spark, DELIVERIES).repartition("file_path").write.parquet(landing)
    job.run(spark)
    typed = spark.read.option("mergeSchema", "true").parquet(f"{job.typed_root}/f.parquet")
    types = dict(typed.dtypes)
    assert types["k"] == "bigint" and types["v"] == "bigint" and types["d"] == "date"
    assert typed.filter("v IS NULL").count() == 1
    drift = {(r.feed, r.column_name): r.drifted for r in job.drift_counts(spark).collect()}
    assert drift[("f", "v")] == 1 and drift[("f", "k")] == 0
    tables = job.register(spark, "bronze_test")
    assert sorted(tables) == ["bronze_test.f", "bronze_test.g"]
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES bronze_test.f").collect()}
    assert props["layer"] == "bronze" and spark.table("bronze_test.f").count() == 5


def raw_rows(job, spark, feed, *columns):
    table = job.raw_table(spark, feed)
    return sorted((tuple(r) for r in table.select(*[f"`{c}`" for c in columns]).collect()), key=repr)


def test_csv_folder_with_odd_headers_and_quotes(spark, tmp_path):
    """Made-up CSV files: names that differ in case, repeat, are blank or hold a dot, a
    field of 10,000 quotes, CR LF line ends, a quoted line break and a late older file."""
    folder = tmp_path / "landing" / "training_programs" / "2024"
    folder.mkdir(parents=True)

    def land(name, text, modified):
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, (modified, modified))

    quotes = '"' + '""' * 10_000 + '"'
    land("b.csv", "\ufeffid,STATUS,status,a.b,id,\r\n1,X,open,5,9,z\r\n\r\n2,Y,\"two\r\nlines\",6,9,z\r\n", 2_000)
    land("c.csv", f"status,id\n{quotes},3", 3_000)
    job = ingest.FeedIngest(landing=str(tmp_path / "landing"), raw_root=f"{tmp_path}/raw", state_root=f"{tmp_path}/state",
                            form=ingest.CSV_FOLDER, expected={"training_programs": ("id", "status", "topic")})
    job.run(spark)
    expected = [("1", "open", "X", "5", None), ("2", "two\r\nlines", "Y", "6", None), ("3", '"' * 10_000, None, None, None)]
    columns = ("id", "status", "STATUS_2", "a.b", "topic")
    assert raw_rows(job, spark, "training_programs", *columns) == expected
    land("a.csv", "id,a.b\n4,1.5\n", 1_000)  # older than the others; a.b was stored as bigint
    job.run(spark)
    job.run(spark)
    assert raw_rows(job, spark, "training_programs", *columns) == [*expected, ("4", None, None, "1.5", None)]
    typed = spark.read.option("mergeSchema", "true").parquet(f"{job.typed_root}/training_programs.parquet")
    assert dict(typed.dtypes)["a.b"] == "bigint"
    assert sorted(r[0] for r in typed.filter("`a.b` IS NOT NULL").select("`a.b`").collect()) == [5, 6]


def test_delivery_split_over_two_reads_stops_the_run(spark, tmp_path):
    job = ingest.FeedIngest(landing=f"{tmp_path}/landing", raw_root=f"{tmp_path}/raw", state_root=f"{tmp_path}/state")
    rows = lines_df(spark, DELIVERIES[:1])
    rows.filter("line_number <= 2").coalesce(1).write.mode("append").parquet(job.landing)
    job.run(spark)
    rows.filter("line_number > 2").coalesce(1).write.mode("append").parquet(job.landing)
    with pytest.raises(Exception, match="in/a.csv"):
        job.run(spark)

"""Tagged tables across refreshes, change feeds, compaction, rebalanced writes
and the month-partitioned export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kpiloom.plans import clean as C
from kpiloom.plans import maintenance, refresh, star
from kpiloom.sinks import files
from kpiloom.sources import raw
from tests.conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def raws(spark):
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    return {name: raw.read_table(spark, path, name) for name in raw.RAW_TABLES}


def test_refresh_laws_and_tags(spark, raws, tmp_path):
    wh = refresh.Warehouse(str(tmp_path / "wh"), "silver_t", "gold_t")
    first, report = refresh.refresh_all(spark, raws, wh)
    second, _ = refresh.refresh_all(spark, raws, wh)
    assert first == second
    rows = {t: n for _, t, n in first}
    for table in C.CLEAN_TABLES:
        assert rows[table.name] + raws[table.raw_table].filter(
            F.col(table.columns[0][1]).isNull()).count() == raws[table.raw_table].count()
    assert rows[star.FACT_MEASUREMENTS] == rows[C.MEASUREMENTS.name]
    assert rows[star.FACT_SURVEYS] == rows[C.SURVEYS.name]
    assert rows[star.FACT_TRAININGS] == rows[C.TRAININGS.name]
    tags = {r.table_name: r for r in refresh.table_tags(spark, wh).collect()}
    assert len(tags) == 10 and all(r.has_comment and r.change_feed for r in tags.values())
    assert {r.layer for n, r in tags.items() if n.startswith("clean_")} == {"silver"}
    assert {r.quality for n, r in tags.items() if not n.startswith("clean_")} == {"gold"}
    # an unchanged rerun changes no table
    assert all(wh.store.feed(spark, name, after=1) is None for _, name, _ in refresh.DERIVED)
    assert spark.table("gold_t.fact_performance_measurements").count() == rows[star.FACT_MEASUREMENTS]
    dropped = {r.rule: r.failed for r in report.collect() if r.action == "drop"}
    assert dropped["measurement_id_not_null"] == raws[raw.MEASUREMENTS].filter("measurement_id IS NULL").count()


def test_compaction_keeps_rows_and_reduces_files(spark, raws, tmp_path):
    src = str(tmp_path / "small")
    measurements = raws[raw.MEASUREMENTS]
    measurements.repartition(40).write.parquet(src)
    count_before, total = files.folder_size(spark, src)
    dest = maintenance.compact_folder(spark, src, str(tmp_path / "out"), target_bytes=total // 3)
    count_after, _ = files.folder_size(spark, dest)
    assert count_after <= min(count_before, -(-total // (total // 3)) + 1)
    assert spark_rows(spark.read.parquet(dest)) == spark_rows(measurements)


def test_rebalanced_files_are_even(spark, raws, tmp_path):
    cleaned = C.clean_measurements(raws[raw.MEASUREMENTS]).repartition(7, "entity_id")
    target = 200_000
    dest = str(tmp_path / "even")
    files.write_rebalanced(spark, cleaned, dest, str(tmp_path / "staging"), target)
    sizes = sorted(r.length for r in files.data_files(spark, dest).collect())
    assert sum(sizes) >= target
    assert all(target / 4 <= s <= 2 * target for s in sizes[1:])
    assert spark_rows(spark.read.parquet(dest)) == spark_rows(cleaned)


def test_export_replaces_only_present_months(spark, tmp_path):
    dest = str(tmp_path / "export")
    first = spark.createDataFrame([("2024-01", 1), ("2024-02", 2), (None, 3)], "yyyymm string, v int")
    maintenance.export_fact_by_month(spark, first, dest)
    second = spark.createDataFrame([("2024-02", 9)], "yyyymm string, v int")
    written = {r.yyyymm: r.rows for r in maintenance.export_fact_by_month(spark, second, dest).collect()}
    assert written == {"2024-02": 1}
    after = sorted((r.yyyymm or "", r.v) for r in spark.read.parquet(dest).collect())
    assert after == [("", 3), ("2024-01", 1), ("2024-02", 9)]

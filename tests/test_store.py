"""Tables that belong to their root folder: changes carried through, several roots and sessions,
unfinished refreshes, withdrawal, merging of small files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import refresh as R
from kpiloom.plans import star
from kpiloom.sinks.files import folder_size
from tests.conftest import data_dir, spark_rows

EARLY, LATE = R.month_start(2024, 6), R.month_start(2026, 1)


def gone():
    return (F.col("_ingest_ts") >= F.lit(R.WITHDRAWN[0])) & (F.col("_ingest_ts") < F.lit(R.WITHDRAWN[1]))


@pytest.fixture(scope="module")
def folder():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    return path


def rows(df, without=()):
    return None if df is None else spark_rows(df.select(sorted(c for c in df.columns if c not in without)))


@pytest.fixture(scope="module")
def grown(spark, folder, tmp_path_factory):
    """One warehouse that takes new rows and a withdrawal, and one rebuilt from whole raw tables each time."""
    root = tmp_path_factory.mktemp("grown")
    grown, rebuilt = R.Warehouse.at(f"{root}/grown"), R.Warehouse.at(f"{root}/rebuilt")
    for after, upto in ((None, EARLY), (EARLY, LATE)):
        R.refresh_added(spark, R.arrived(spark, folder, after, upto), grown)
        R.refresh_all(spark, R.arrived(spark, folder, None, upto), rebuilt)
    R.withdraw(spark, gone(), grown)
    R.refresh_all(spark, {n: r.filter(~gone()) for n, r in R.arrived(spark, folder, None, LATE).items()}, rebuilt)
    return grown, rebuilt


@pytest.mark.parametrize("name", [name for _, name, _ in R.DERIVED])
def test_changes_carried_through_equal_a_rebuild(spark, grown, name):
    carried, rebuilt = (wh.store for wh in grown)
    for number in (1, 2, 3):
        assert rows(carried.table(spark, name, number)) == rows(rebuilt.table(spark, name, number))
        assert rows(carried.feed(spark, name, number - 1, number)) == rows(rebuilt.feed(spark, name, number - 1, number))


def test_second_withdrawal_changes_nothing(spark, grown):
    again = R.withdraw(spark, gone(), grown[0])
    assert not any(v.changes or v.added for v in again.after.values())


def test_two_roots_and_two_sessions(spark, folder, tmp_path):
    raws = R.arrived(spark, folder, None, LATE)
    first, second = R.Warehouse.at(f"{tmp_path}/a"), R.Warehouse.at(f"{tmp_path}/b/")
    R.refresh_silver(spark, raws, first)
    R.refresh_silver(spark, {n: r.limit(0) for n, r in raws.items()}, second)
    entities = raws["public_entities"].filter("entity_id IS NOT NULL").count()
    shown = lambda session, wh: session.table(f"{wh.silver_db}.clean_public_entities").count()
    assert shown(spark, first) == first.store.feed(spark, "clean_public_entities").count() == entities
    assert shown(spark, second) == 0 and not second.store.versions(spark)["clean_public_entities"].rows
    # a session that knows nothing but the root goes on where the last one stopped
    other = spark.newSession()
    spark.sql(f"DROP DATABASE {first.silver_db} CASCADE")
    R.refresh_silver(other, raws, R.Warehouse.at(f"{tmp_path}/a"))
    assert first.store.feed(other, "clean_public_entities", after=1) is None
    assert shown(other, first) == entities


def test_fact_rows_follow_their_dimension_row(spark, tmp_path):
    # made-up rows: an entity that arrives after its survey, and is then renamed
    wh = R.Warehouse.at(str(tmp_path))
    empty = {n: r.limit(0) for n, r in R.arrived(spark, data_dir("odd"), None, EARLY).items()}
    entity = lambda name, day: spark.createDataFrame([(7, name, f"2024-01-0{day} 00:00:00")], "entity_id long, entity_name_en string, at string").select(
        "entity_id", "entity_name_en", F.col("at").cast("timestamp").alias("_ingest_ts"))
    filled = lambda table, new: empty[table].unionByName(new, allowMissingColumns=True)
    survey = spark.createDataFrame([(1, 7), (2, 8)], "survey_id long, entity_id long")
    names = []
    for new in ({"beneficiary_satisfaction": survey}, {"public_entities": entity("Old", 1)}, {"public_entities": entity("New", 2)}):
        R.refresh_added(spark, empty | {t: filled(t, r) for t, r in new.items()}, wh)
        names.append(sorted((r.survey_id, r.entity_name_en) for r in wh.table(spark, star.FACT_SURVEYS).collect()))
    assert names == [[("1", None), ("2", None)], [("1", "Old"), ("2", None)], [("1", "New"), ("2", None)]]
    last = wh.store.feed(spark, star.FACT_SURVEYS, after=2).collect()
    assert sorted((r.change_type, r.survey_id, r.entity_name_en) for r in last) == [("delete", "1", "Old"), ("insert", "1", "New")]


def test_a_withdrawal_neither_compares_nor_sorts_clean_rows(spark, folder, tmp_path):
    wh = R.Warehouse.at(str(tmp_path))
    R.refresh_added(spark, R.arrived(spark, folder, None, LATE), wh)
    after = R.withdraw(spark, gone(), wh).after
    for name in ("clean_performance_measurements", star.FACT_MEASUREMENTS):
        assert after[name].removed and not after[name].changes

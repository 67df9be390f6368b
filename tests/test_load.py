"""The whole load from CSV files to facts, run again as files keep arriving."""

from __future__ import annotations

import datetime as dt

from kpiloom.plans import load, star
from kpiloom.sources import ingest

# Made-up deliveries of three feeds.
ENTITIES = "entity_id,entity_name_en,sector\n100,{name},Health\n"
INDICATORS = "indicator_id,indicator_code\n7,KPI-7\n"
MEASUREMENTS = "measurement_id,entity_id,indicator_id,measurement_date,actual_value,target_value\n"


def land(folder, feed, name, text):
    (folder / feed).mkdir(parents=True, exist_ok=True)
    (folder / feed / name).write_text(text)


def test_second_run_adds_new_files_and_replaces_the_same_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    job = load.Load(str(landing), f"{tmp_path}/tables")
    facts = f"{job.warehouse.gold_db}.{star.FACT_MEASUREMENTS}"
    changes = lambda after: job.warehouse.store.feed(spark, star.FACT_MEASUREMENTS, after)

    def held(run):
        return {r.table_name: (r.new_files, r.rows) for r in run.collect()}

    def stored():
        columns = ("measurement_id", "entity_name_en", "indicator_code", "measurement_date", "variance_pct_calc")
        return sorted(tuple(r) for r in spark.table(facts).select(*columns).collect())

    land(landing, "public_entities", "a.csv", ENTITIES.format(name="Old"))
    land(landing, "performance_indicators", "a.csv", INDICATORS)
    land(landing, "performance_measurements", "a.csv", MEASUREMENTS + "1,100,7,2024-03-01,15,10\n,100,7,2024-03-01,1,1\n")
    first = held(job.run(spark))
    day = dt.date(2024, 3, 1)
    assert stored() == [("1", "Old", "KPI-7", day, 50.0)]
    assert first["performance_measurements"] == (1, 2) and first["training_programs"] == (0, 0)
    assert [r.change_type for r in changes(0).collect()] == ["insert"]

    land(landing, "performance_measurements", "b.csv", MEASUREMENTS + "2,100,8,2024-03-01,5,10\n")
    land(landing, "public_entities", "b.csv", ENTITIES.format(name="New"))
    second = held(job.run(spark))
    expected = [("1", "New", "KPI-7", day, 50.0), ("2", "New", None, day, -50.0)]
    assert stored() == expected
    assert second["performance_measurements"] == (1, 3) and second[star.FACT_MEASUREMENTS] == (None, 2)
    assert sorted((r.change_type, r.measurement_id) for r in changes(1).collect()) == [("delete", "1"), ("insert", "1"), ("insert", "2")]

    third = held(job.run(spark))
    assert stored() == expected and third["performance_measurements"] == (0, 3)
    assert changes(2) is None
    raw = f"{job.warehouse.bronze_db}.performance_measurements"
    assert spark.table(raw).count() == 3 and all(spark.catalog.getTable(t).description for t in (facts, raw))


def test_history_file_keeps_every_kind_of_text(spark, tmp_path):
    # made-up measurements with line breaks, quotes and backslashes in their notes
    notes = ['a\nb\r\nc\rd', 'say ""x"" \\', "", None, "té, \t مرحبا"]
    lines = [f'{i},2024-03-01,{"" if n is None else chr(34) + n + chr(34)}' for i, n in enumerate(notes)]
    (tmp_path / "history.csv").write_bytes(("measurement_id,measurement_date,notes\n" + "\n".join(lines) + "\n").encode())
    job = load.Load(f"{tmp_path}/landing", f"{tmp_path}/tables")
    job.add_history(spark, "performance_measurements", f"{tmp_path}/history.csv")
    stored = job.warehouse.table(spark, "performance_measurements").orderBy("measurement_id").collect()
    assert [r.notes for r in stored] == [n and n.replace('""', '"') for n in notes]
    facts = job.warehouse.table(spark, star.FACT_MEASUREMENTS)
    assert {r.measurement_date for r in facts.collect()} == {dt.date(2024, 3, 1)} and facts.count() == len(notes)


def test_many_tasks_share_a_history_file(spark, tmp_path):
    # made-up notes with line breaks, so that blocks of 50 bytes begin inside of them
    notes = {i: "line\n" * (i % 7) + f'"note" {i},\n\n' + "x" * (i * 13 % 60) for i in range(200)}
    for name, kept in (("a.csv", range(150)), ("b.csv", range(150, 200))):
        rows = [f'{i},"{notes[i].replace(chr(34), chr(34) * 2)}"\n' for i in kept]
        (tmp_path / name).write_text("measurement_id,notes\n" + "\n".join(rows))
    paths = [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"]
    read = ingest.read_csv(spark, paths, block_bytes=50)
    assert read.rdd.getNumPartitions() > 100
    found = read.collect()
    assert len(found) == 200 and {int(r.measurement_id): r.notes for r in found} == notes
    assert {(r._source_file.rsplit("/", 1)[1], int(r.measurement_id) < 150) for r in found} == {("a.csv", True), ("b.csv", False)}

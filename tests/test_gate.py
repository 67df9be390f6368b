"""Files with too many faulty records wait; all others go through to the facts."""

from __future__ import annotations

from kpiloom.plans import gate, load, star

# Made-up deliveries; some of their records lack an id or a date on purpose.
ENTITIES = "entity_id,entity_name_en\n1,One\n"
LATE_ENTITIES = "entity_id,entity_name_en\n2,Two\n,Nobody\n"
HEADER = "measurement_id,entity_id,measurement_date\n"
GOOD = HEADER + "".join(f"g{i},{1 + i % 2},2024-03-01\n" for i in range(24)) + ",1,2024-03-01\n"
FAULTY = HEADER + "b1,1,2024-03-01\nb2,1,no date\n,,\n"


def test_faulty_files_wait_until_released(spark, tmp_path):
    def land(feed, name, text):
        folder = tmp_path / "landing" / feed
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)

    def report():
        return {r.file_path.rsplit("/", 1)[1]: tuple(r)[2:] for r in job.report(spark).collect()}

    def facts():
        return sorted(r.measurement_id for r in job.load.warehouse.table(spark, star.FACT_MEASUREMENTS).collect())

    job = gate.GatedLoad(load.Load(f"{tmp_path}/landing", f"{tmp_path}/tables"))
    land("public_entities", "one.csv", ENTITIES)
    land("public_entities", "two.csv", LATE_ENTITIES)
    land("performance_measurements", "good.csv", GOOD)
    land("performance_measurements", "faulty.csv", FAULTY)
    job.run(spark)
    good = sorted(f"g{i}" for i in range(24))
    held = {"two.csv": (2, 1, False, 0, None), "faulty.csv": (3, 2, False, 0, None)}
    assert report() == {"one.csv": (1, 0, True, 1, None), "good.csv": (25, 1, True, 24, 12), **held}
    assert facts() == good

    job.run(spark)
    assert facts() == good

    job.release(spark)
    released = {"two.csv": (2, 1, True, 1, None), "faulty.csv": (3, 2, True, 2, 0)}
    assert report() == {"one.csv": (1, 0, True, 1, None), "good.csv": (25, 1, True, 24, 0), **released}
    assert facts() == ["b1", "b2", *good]

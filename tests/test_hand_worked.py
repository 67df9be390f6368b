"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import _inputs as I
from kpiloom.plans import deliveries, models, versions
from tests.conftest import data_dir

COLUMNS = "entity_id string, indicator_id string, yyyymm string, actual_value double, target_value double, on_target_flag boolean"
ROWS = [
    ("e1", "i1", "2024-01", 10.0, 10.0, True),
    ("e1", "i1", "2024-01", 8.0, 10.0, False),
    ("e1", "i1", "2024-04", 12.0, 12.0, True),
    ("e1", "i1", "2024-04", 12.0, None, None),
    ("e2", "i1", "2023-12", 5.0, 10.0, False),
    ("e2", "i1", "2024-02", 5.0, 10.0, False),
    ("e2", "i2", "2024-01", 1.0, 3.0, False),
    ("e2", "i2", "2024-05", 1.0, 3.0, False),
    (None, "i1", "2024-01", 1.0, 1.0, True),
    ("e1", None, "2024-01", 1.0, 1.0, True),
    ("e1", "i1", None, 1.0, 1.0, True),
]
INDICATORS = [("i1", " Monthly ", 10.0, "K1", "e1"), ("i2", "Annual", None, "K2", "e2"), ("i3", "monthly", 1.0, "K3", None)]


@pytest.fixture(scope="module")
def measurements(spark):
    year = F.substring("yyyymm", 1, 4).cast("int")
    date = F.to_date(F.concat("yyyymm", F.lit("-15")))
    variance = (F.col("actual_value") - F.col("target_value")) / F.col("target_value") * 100
    return spark.createDataFrame(ROWS, COLUMNS).withColumns({"year": year, "measurement_date": date, "variance_pct_calc": variance})


@pytest.fixture(scope="module")
def indicators(spark):
    names = "indicator_id string, measurement_frequency string, target_value_2024 double, indicator_code string, owner_entity_id string"
    return spark.createDataFrame(INDICATORS, names)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_anomalies_by_median_deviation(spark):
    day = dt.date(2024, 1, 1)
    values = [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 5.0, 100.0]
    table = [(str(k), "many", "e", day, v) for k, v in enumerate(values)]
    table += [(str(k), "few", "e", day, v) for k, v in enumerate(values[1:])]
    table += [(str(k), "flat", "e", day, 7.0 if k else 70.0) for k in range(12)] + [("x", "many", "e", day, None)]
    names = "measurement_id string, indicator_id string, entity_id string, measurement_date date, actual_value double"
    found = deliveries.measurement_anomalies(spark.createDataFrame(table, names)).collect()
    # Median 3; deviations 0 0 0 1 1 1 1 2 2 97, so their median is 1.
    assert [(r.measurement_id, r.indicator_id, r.median, r.mad) for r in found] == [("9", "many", 3.0, 1.0)]
    assert found[0].robust_z == pytest.approx(0.6745 * 97)


def test_measurement_changes_need_no_shuffle(spark, capsys):
    raws = I.raw_table(spark, data_dir("odd"), "performance_measurements")
    changes = versions.measurement_change_feed(raws, versions.DEFAULT_T1, versions.DEFAULT_T2)
    changes.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert changes.columns[:2] == ["change_type", "measurement_id"] and rows(changes, "change_type") <= {("insert",)}


def test_trend_forecast_on_held_out_quarters(spark):
    """On steady trends the forecast of the next quarter beats repeating the last one."""
    start = 2021 * 4
    series = {f"i{k}": [10.0 + k * q + (q * 7 + k) % 3 * 0.2 for q in range(9)] for k in range(1, 6)}
    past = [("e", name, (start + q) // 4, (start + q) % 4 * 3 + 1, v) for name, values in series.items() for q, v in enumerate(values[:-1])]
    df = spark.createDataFrame(past, "entity_id string, indicator_id string, year int, month int, actual_value double")
    got = {r.indicator_id: r.forecast_actual for r in models.forecast_next_quarter(df).collect()}
    error = sum(abs(got[name] - values[-1]) for name, values in series.items())
    repeated = sum(abs(values[-2] - values[-1]) for values in series.values())
    assert error < repeated / 2

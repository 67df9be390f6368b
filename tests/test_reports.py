"""Approximate reports within their error bounds, models on held-out data, and
the schema pre-flight check."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kpiloom.plans import _inputs as I
from kpiloom.plans import models, monitoring, satisfaction
from kpiloom.sources import raw
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    path = data_dir("sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    return path


def test_approx_distinct_within_bounds(spark, folder):
    surveys = I.surveys(spark, folder)
    got = satisfaction.approx_distinct_beneficiaries(surveys)
    exact = surveys.filter("entity_id IS NOT NULL AND yyyymm IS NOT NULL AND beneficiary_id IS NOT NULL").groupBy(
        "entity_id", "yyyymm").agg(F.count_distinct("beneficiary_id").alias("exact"))
    rows = got.join(exact, ["entity_id", "yyyymm"]).collect()
    assert rows and all(r.beneficiaries <= r.responses for r in rows)
    assert all(r.beneficiaries == r.exact for r in rows if r.exact <= 100)
    close = sum(abs(r.beneficiaries - r.exact) <= 0.05 * r.exact for r in rows)
    assert close >= 0.95 * len(rows)


def test_approx_quantiles_within_rank_error(spark, folder):
    surveys = I.surveys(spark, folder)
    got = {(r.entity_id, r.year): r for r in satisfaction.approx_score_quantiles(surveys).collect()}
    pdf = surveys.filter("entity_id IS NOT NULL AND year IS NOT NULL AND overall_satisfaction_score IS NOT NULL") \
        .select("entity_id", "year", "overall_satisfaction_score").toPandas()
    for (entity, year), part in pdf.groupby(["entity_id", "year"]):
        values = np.sort(part.overall_satisfaction_score.to_numpy())
        n = len(values)
        row = got[(entity, year)]
        assert row.responses == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = max(1, math.ceil(q * n))
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, round(0.01 * n)), (entity, year, q)


def test_lag_quantiles_within_rank_error(spark, folder):
    raws = {name: raw.read_table(spark, folder, name) for name in raw.RAW_TABLES}
    got = {r.table_name: r for r in monitoring.ingest_lag_quantiles(raws).collect()}
    m = raws[raw.MEASUREMENTS].filter("measurement_date IS NOT NULL").select(
        F.datediff(F.to_date("_ingest_ts"), "measurement_date").alias("lag")).toPandas()
    lags = np.sort(m.lag.to_numpy())
    row = got[raw.MEASUREMENTS]
    assert row.rows == len(lags)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = np.nonzero(lags == v)[0] + 1
        assert ranks.size and np.min(np.abs(ranks - math.ceil(q * len(lags)))) <= max(1, 0.01 * len(lags))


def test_recommend_model_on_held_out(spark, folder, tmp_path):
    scored = models.predict_would_recommend(I.surveys(spark, folder), str(tmp_path / "model"))
    assert scored.filter((F.col("p_recommend") < 0) | (F.col("p_recommend") > 1)).count() == 0
    assert scored.filter(F.col("survey_id").cast("bigint") % 5 != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_recommend", labelCol="label").evaluate(
        scored.withColumn("label", F.col("would_recommend_flag").cast("double")))
    assert auc >= 0.8
    assert os.path.isdir(tmp_path / "model")


def test_forecast_matches_least_squares(spark):
    rows = [("e", "i", 2023, 1, 10.0), ("e", "i", 2023, 4, 12.0), ("e", "i", 2023, 7, 15.0), ("e", "i", 2023, 8, 17.0),
            ("e", "j", 2024, 2, 5.0), ("f", "i", None, None, 3.0)]
    df = spark.createDataFrame(rows, "entity_id string, indicator_id string, year int, month int, actual_value double")
    got = {(r.entity_id, r.indicator_id): r for r in models.forecast_next_quarter(df).collect()}
    x = np.array([2023 * 4 + 0, 2023 * 4 + 1, 2023 * 4 + 2])
    y = np.array([10.0, 12.0, 16.0])
    slope, intercept = np.polyfit(x, y, 1)
    r = got[("e", "i")]
    assert r.forecast_quarter == "2023-Q4" and r.quarters_observed == 3
    assert r.forecast_actual == pytest.approx(slope * (x[-1] + 1) + intercept)
    assert got[("e", "j")].forecast_actual == 5.0 and ("f", "i") not in got


def test_segments_cover_every_response(spark, folder):
    surveys = I.surveys(spark, folder)
    seg = models.satisfaction_segments(surveys, k=3)
    assert seg.count() == surveys.filter("survey_id IS NOT NULL").count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2}


def test_schema_check_flags_missing_and_wrong_types(spark, folder):
    raws = {name: raw.read_table(spark, folder, name) for name in raw.RAW_TABLES}
    assert all(r.ok for r in monitoring.raw_schema_check(spark, raws).collect())
    broken = dict(raws)
    broken[raw.MEASUREMENTS] = raws[raw.MEASUREMENTS].drop("notes").withColumn("measurement_date", F.lit(1))
    bad = {(r.column_name, r.present, r.ok) for r in monitoring.raw_schema_check(spark, broken).collect() if not r.ok}
    assert bad == {("notes", False, False), ("measurement_date", True, False)}
    with pytest.raises(ValueError):
        monitoring.assert_schemas(broken)

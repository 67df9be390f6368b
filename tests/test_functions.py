"""Hand-worked edge cases of the clean layer's expressions and operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType

from kpiloom.functions import measures as M
from kpiloom.functions import standardize as S
from kpiloom.operators.dimensional import latest_per_key, lookup
from kpiloom.operators.quality import DROP, WARN, Rule, apply_rules, rule_report


def one_col(spark, rows, ddl, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_variance_pct(spark):
    rows = [(150.0, 100.0, 7.0), (5.0, 0.0, 7.0), (None, 100.0, 7.0), (5.0, None, 7.0), (5.0, 0.0, None),
            (-50.0, -100.0, 7.0)]
    got = one_col(spark, rows, "a double, t double, r double", M.variance_pct("a", "t", "r"))
    assert got == [50.0, 7.0, 7.0, 7.0, None, -50.0]


def test_on_target(spark):
    rows = [(100.0, 100.0), (0.0, 0.0), (-50.0, -100.0), (99.0, 100.0), (None, 1.0), (1.0, None)]
    got = one_col(spark, rows, "a double, t double", M.on_target("a", "t"))
    assert got == [True, True, True, False, None, None]


def test_clamp(spark):
    rows = [(-3.0,), (0.0,), (7.5,), (10.0,), (42.0,), (None,), (float("nan"),)]
    got = one_col(spark, rows, "x double", M.clamp("x"))
    assert got == [0.0, 0.0, 7.5, 10.0, 10.0, None, 10.0]


def test_tri_state(spark):
    # made-up survey answers covering spellings, padding and other scripts
    answers = [" Yes", "Y", "TRUE", "1", "No ", "n", "False", "0", "maybe", "t", "1.0", "", None, "\tyes",
               "YES ", "نعم"]
    got = one_col(spark, [(a,) for a in answers], "x string", M.tri_state("x"))
    assert got == [True, True, True, True, False, False, False, False, None, None, None, None, None, None, None, None]


def test_inclusive_days_rate_cost(spark):
    d = dt.date
    rows = [(d(2024, 3, 1), d(2024, 3, 1)), (d(2024, 2, 28), d(2024, 3, 1)), (d(2024, 3, 5), d(2024, 3, 1)),
            (None, d(2024, 3, 1))]
    assert one_col(spark, rows, "s date, e date", M.inclusive_days("s", "e")) == [1, 3, -3, None]
    rows = [(15.0, 20.0), (30.0, 20.0), (5.0, 0.0), (5.0, -1.0), (5.0, None), (None, 20.0)]
    assert one_col(spark, rows, "c double, p double", M.completion_rate("c", "p")) == [0.75, 1.5, None, None, None, None]
    rows = [(20.0, 2.5), (0.0, 2.5), (-1.0, 2.5), (None, 2.5)]
    assert one_col(spark, rows, "p double, u double", M.total_cost("p", "u")) == [50.0, 0.0, -2.5, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in M.calendar_columns("d").items()]).collect()
    assert tuple(rows[0]) == (2024, 3, "2024-03")
    assert tuple(rows[1]) == (None, None, None)


def test_as_double_text_is_strict(spark):
    texts = ["12", " 12.5 ", "\t-3e2", "1,234.5", "n/a", "-", "", "1d", "NaN", None, ".5", "1."]
    got = one_col(spark, [(t,) for t in texts], "x string", S.as_double("x", StringType()))
    assert got == [12.0, 12.5, -300.0, None, None, None, None, None, None, None, 0.5, 1.0]
    assert one_col(spark, [(3,)], "x bigint", S.as_double("x", DoubleType())) == [3.0]


def test_as_date_iso_only(spark):
    texts = ["2024-03-05", " 2024-03-05 ", "2024-03", "2024", "2024-02-30", "05/03/2024", "n/a", "", "2024-3", None]
    got = one_col(spark, [(t,) for t in texts], "x string", S.as_date("x", StringType()))
    d = dt.date
    assert got == [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 1), d(2024, 1, 1), None, None, None, None, None, None]
    assert one_col(spark, [(d(2024, 1, 2),)], "x date", S.as_date("x", DateType())) == [d(2024, 1, 2)]


def test_trim_removes_spaces_only(spark):
    got = one_col(spark, [("  a  ",), ("\ta ",), ("   ",)], "x string", S.trim_spaces("x"))
    assert got == ["a", "\ta ", ""]


def test_key_rule_drops_null_not_blank(spark):
    df = spark.createDataFrame([(None, 1), (" ", 2), ("7", 3)], "k string, v int")
    rules = [Rule("k_not_null", "k IS NOT NULL", DROP), Rule("v_small", "v < 3", WARN)]
    kept = apply_rules(df, rules)
    assert sorted(r.v for r in kept.collect()) == [2, 3]
    report = {r.rule: (r.passed, r.failed) for r in rule_report(df, rules, "t").collect()}
    assert report == {"k_not_null": (2, 1), "v_small": (1, 1)}


def test_latest_version_keeps_whole_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([("k", t1, "Active"), ("k", t2, None), ("j", t1, "x"), ("j", t1, "y")],
                               "k string, ts timestamp, status string")
    got = {r.k: r.status for r in latest_per_key(df, "k", "ts").collect()}
    assert got == {"k": None, "j": "y"}


def test_lookup_keeps_unmatched_rows(spark):
    facts = spark.createDataFrame([("a", 1), (None, 2), ("zz", 3), ("a", 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "A")], "k string, name string")
    got = sorted((r.v, r.name) for r in lookup(facts, dim, "k").collect())
    assert got == [(1, "A"), (2, None), (3, None), (4, "A")]
    with pytest.raises(ValueError):
        lookup(facts, dim.withColumn("v", F.lit(1)), "k")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    assert df.select(M.utc_date("ts")).first()[0] == dt.date(2024, 1, 1)


def test_lookup_keeps_null_keys_and_scans_the_fact_once(spark, tmp_path):
    spark.createDataFrame([("a", 1), (None, 2), ("zz", 3)], "k string, v int").write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    dim = spark.createDataFrame([("a", "A")], "k string, name string")
    broadcasting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup(facts, dim, "k")
        got = sorted((r.v, r.k, r.name) for r in joined.collect())
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasting)
    assert got == [(1, "a", "A"), (2, None, None), (3, "zz", None)]
    assert joined.columns == ["k", "v", "name"]
    assert plan.count("parquet") == 1


def test_exact_median_matches_numpy(spark):
    import numpy as np

    from kpiloom.operators.quantiles import exact_median

    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=5001), "b": rng.integers(0, 4, size=2000).astype(float),
              "c": np.array([7.0]), "d": np.array([1.0, 2.0]), "e": np.concatenate([np.zeros(900), np.ones(1100)])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "x").collect()}
    assert got == {g: (len(xs), float(np.median(xs))) for g, xs in groups.items()}

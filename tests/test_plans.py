"""Physical plans have the intended shape: pushed filters, pruned columns, no
Python evaluation, partial top-1 before the dimension shuffle, partial
aggregation before report shuffles, and no shuffle of facts for small dimensions."""

from __future__ import annotations

import os

import pytest

from kpiloom.plans import clean, deliveries, star
from kpiloom.plans import _inputs as I
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    path = data_dir("sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    return path


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_clean_is_one_narrow_pass(spark, folder, capsys):
    text = plan(clean.clean_measurements_job(spark, folder), capsys)
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(measurement_id)]" in text
    assert "confidence_level" not in text and "_source_file" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_dimension_limits_versions_before_shuffle(spark, folder, capsys):
    text = plan(star.dim_entities_job(spark, folder), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_fact_lookups_do_not_shuffle_the_fact(spark, folder, capsys):
    text = plan(star.fact_measurements_job(spark, folder), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_duplicate_report_shuffles_no_whole_row(spark, folder, capsys):
    text = plan(deliveries.duplicate_measurements_job(spark, folder), capsys)
    assert "hashpartitioning(measurement_id" in text and "notes" not in "".join(x for x in text.splitlines() if "hashpartitioning" in x)

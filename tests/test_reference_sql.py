"""Each query with reference SQL returns the same rows as that SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from kpiloom.plans import sql as reference
from kpiloom.plans.catalog import JOBS
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(reference.statements()))
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = JOBS[name](spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(duck, reference.statement(name)))

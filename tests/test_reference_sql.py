"""Each query with a reference statement returns exactly its rows (as a multiset).

Runs on the small tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck, duck_rows, spark_rows
from strata import jobs
from strata.operators.reference_sql import available, sql_text

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(con, sql_text(name))
    assert got == want, diff(got, want)

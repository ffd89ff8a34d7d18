"""Every job that SQL can state is compared with its DuckDB reference query.

At sf0.01 and on the odd-rows tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.registry import JOBS_WITH_SQL


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_matches_reference_sql(spark, name):
    root = data_dir("sf0.01")
    job, sql = JOBS_WITH_SQL[name]
    assert_same_rows(job(spark, root), sql, root, rel=1e-7)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    root = data_dir("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    job, sql = JOBS_WITH_SQL[name]
    assert_same_rows(job(spark, root), sql, root, rel=1e-7)

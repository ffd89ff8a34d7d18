"""Jobs that keep their progress go on where the last run stopped."""

from __future__ import annotations

import os
import tempfile

import pytest

from attar.plans import maintenance, streams
from attar.session import OUTPUT_DIR_CONF, state_dir
from tests.conftest import data_dir


@pytest.fixture
def kept(spark):
    """A session whose jobs keep their state in one folder."""
    folder = tempfile.mkdtemp(prefix="attar-test-kept-")
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    yield folder
    spark.conf.unset(OUTPUT_DIR_CONF)


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("job", [streams.live_metrics_stream, streams.daily_sales_stream, streams.product_units_stream,
                                 maintenance.apply_product_changes, maintenance.apply_shopper_changes])
def test_second_run_processes_nothing_and_returns_the_same(spark, kept, job):
    root = data_dir("sf0.001")
    first = job(spark, root)
    rows, written = sorted(map(str, first.collect())), _files(kept)
    second = job(spark, root)
    assert rows and sorted(map(str, second.collect())) == rows and second.columns == first.columns
    assert _files(kept) == written


def test_edit_job_returns_one_status_a_change(spark, kept):
    root = data_dir("sf0.001")
    changes = spark.read.parquet(os.path.join(root, "product_changes.parquet"))
    maintenance.apply_product_changes(spark, root)
    assert maintenance.apply_product_changes(spark, root).count() == changes.count()


def test_state_is_kept_only_in_a_configured_folder(spark, kept):
    assert state_dir(spark, "job", "/a/") == state_dir(spark, "job", "/a") != state_dir(spark, "job", "/b")
    spark.conf.unset(OUTPUT_DIR_CONF)
    assert state_dir(spark, "job", "/a") != state_dir(spark, "job", "/a")

"""The command line lists jobs and runs one into a new folder."""

from __future__ import annotations

import os
import tempfile

from attar.__main__ import jobs, main
from tests.conftest import data_dir


def test_job_list_covers_the_plans():
    names = jobs()
    assert {"product_demand_forecast", "profit_forecast_30d", "apply_product_changes", "live_metrics_stream",
            "train_price_models", "ingest_orders_csv"} <= set(names)
    assert len(names) >= 100


def test_run_one_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="attar-cli-"), "forecast")
    assert main(["demand_summary", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1

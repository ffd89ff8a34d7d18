"""Whole, exact results when one product and one customer hold a third of all order rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.registry import JOBS_WITH_SQL


@pytest.fixture(scope="module")
def skewed_root(spark):
    """sf0.01 tables with the best seller's and walk-in customer's rows repeated (made up for the test)."""
    src = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="attar-skew-")
    orders = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    hot = orders.where((F.col("product_id") == "PO-000000001") | (F.col("customer_id") == "CU-000000001"))
    copies = max(1, int(orders.count() / 2 / max(1, hot.count())))
    skewed = orders
    for _ in range(copies):
        skewed = skewed.unionByName(hot)
    skewed.repartition(8).write.parquet(os.path.join(root, "shop_orders.parquet"))
    for t in ("catalog", "shoppers", "ledger", "price_requests", "profit_targets"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.fixture()
def forced_skew_handling(spark):
    # Small thresholds make these few-megabyte hot partitions count as skewed and be split,
    # as hot partitions of a large input are under the default settings.
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_keys_hold_a_third(spark, skewed_root):
    orders = spark.read.parquet(os.path.join(skewed_root, "shop_orders.parquet"))
    n = orders.count()
    assert orders.where((F.col("product_id") == "PO-000000001") | (F.col("customer_id") == "CU-000000001")).count() * 3 >= n


@pytest.mark.parametrize("name", ["business_metrics", "product_demand_forecast", "sales_report", "order_details",
                                  "regional_monthly_metrics", "star_integrity_report", "product_trends",
                                  "inventory_recommendations", "priced_orders", "sales_star"])
def test_skewed_orders_match_reference_sql(spark, skewed_root, forced_skew_handling, name):
    job, sql = JOBS_WITH_SQL[name]
    df = job(spark, skewed_root)
    assert_same_rows(df, sql, skewed_root, rel=1e-7)
    if name in ("order_details", "priced_orders", "sales_star"):
        # Row-level joins keep every order row, so adaptive execution must have split the hot partitions.
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()

"""Column pruning and filter pushdown reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from attar.plans import ledger, shop
from tests.conftest import data_dir


def _scans(df) -> tuple[list[str], list[str]]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan), re.findall(r"PushedFilters: (\[[^\]]*\])", plan)


def test_kpis_read_only_the_columns_they_use(spark):
    schemas, _ = _scans(shop.business_metrics(spark, data_dir("sf0.01")))
    assert sorted(schemas) == ["struct<product_id:string,quantity:bigint>",
                               "struct<product_id:string,unit_price:double>"]


def test_filters_reach_the_scan(spark):
    _, filters = _scans(shop.low_stock_products(spark, data_dir("sf0.01")))
    assert filters == ["[IsNotNull(stock), LessThan(stock,10)]"]
    schemas, filters = _scans(ledger.order_type_patterns(spark, data_dir("sf0.01")))
    assert schemas == ["struct<order_type:string,total_price:double,total_quantity:double>"]
    assert filters == ["[IsNotNull(order_type)]"]


@pytest.mark.parametrize("job, table, most", [
    (shop.sales_report, "shop_orders", 0),  # reads its checkpointed totals
    (shop.product_demand_forecast, "shop_orders", 1), (shop.top_products, "shop_orders", 1),
    (shop.profitability_features, "shop_orders", 1), (shop.trend_leaderboards, "shop_orders", 1),
    (shop.star_integrity_report, "shop_orders", 2), (ledger.profit_forecast_30d, "ledger", 1)])
def test_jobs_scan_their_large_table_once(spark, job, table, most):
    """Only the integrity report reads it again, to look for repeated rows."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse shows in the static plan
    try:
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(rf"FileScan parquet[^\n]*{table}", plan)) <= most
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rows_meet_before_repeated_ones_are_counted(spark):
    """A task that groups all rows it has read, hardly any of them equal, would hold its whole part of the table."""
    plan = shop.star_integrity_report(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    lines = plan.splitlines()
    grouped = [n for n, line in enumerate(lines) if "HashAggregate(keys=[order_id" in line]
    assert grouped and "Exchange hashpartitioning(order_id" in "\n".join(lines[grouped[-1] + 1:grouped[-1] + 3])

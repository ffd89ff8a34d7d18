"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from attar.operators import kpis, profiling
from attar.sources.tables import ShopTables
from tests.conftest import data_dir


def _rank_ok(values: list[float], v: float, target_rank: float, n: int) -> bool:
    """Some position of ``v`` in the sorted values lies within 0.001 * n of ``target_rank``."""
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    tol = 0.001 * n
    return lo - tol <= target_rank <= hi + tol


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_medians(spark, scale):
    ledger = ShopTables(spark, data_dir(scale)).ledger
    pdf = ledger.select("oil_price", "splash_price", "boxed_price", "shipping_cost", "shipping_method").toPandas()
    exact = {c: sorted(pdf[c].dropna().tolist()) for c in ["oil_price", "splash_price", "boxed_price"]}
    exact["delivery_shipping_cost"] = sorted(pdf.loc[pdf.shipping_method == "Delivery", "shipping_cost"].dropna())
    for r in profiling.approx_ledger_medians(ledger).collect():
        values = exact[r.measure]
        assert r.n == len(values)
        assert _rank_ok(values, r.median, len(values) / 2, len(values)), r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_iqr(spark, scale):
    clean = profiling.clean_ledger(ShopTables(spark, data_dir(scale)).ledger)
    pdf = clean.select(*profiling.NUMERIC_FEATURES).toPandas()
    for r in profiling.approx_iqr_outliers(clean).collect():
        values = sorted(pdf[r.feature].dropna().tolist())
        n = len(values)
        assert _rank_ok(values, r.q1, 0.25 * n, n) and _rank_ok(values, r.q3, 0.75 * n, n), r
        iqr = r.q3 - r.q1
        assert (r.low, r.high) == (r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr)
        assert r.outliers == sum(1 for v in values if v < r.low or v > r.high)


def test_approx_distinct_buyers(spark):
    orders = ShopTables(spark, data_dir("sf0.01")).shop_orders
    got = {r.month: r for r in kpis.approx_distinct_buyers(orders).collect()}
    dated = orders.withColumn("month", F.trunc(F.try_to_date("order_date", "d/M/yyyy"), "month"))
    exact = (dated.where(F.col("month").isNotNull()).groupBy("month")
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                  F.count_distinct("product_id").alias("products")).collect())
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.month]
        assert g.orders == e.orders
        assert abs(g.customers - e.customers) <= 0.05 * e.customers
        assert abs(g.products - e.products) <= 0.05 * e.products

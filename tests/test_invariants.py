"""Results do not depend on partitioning, and summaries add up to their detail rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from attar.operators import demand, inventory, kpis, reports, trends
from attar.sources.tables import ShopTables
from tests.conftest import data_dir


def test_kpis_survive_repartitioning(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    a = kpis.business_metrics(t.shop_orders, t.catalog).first()
    b = kpis.business_metrics(t.shop_orders.repartition(37, "order_id"), t.catalog.repartition(5)).first()
    assert a == b
    fa = sorted(tuple(r) for r in demand.product_demand_forecast(t.shop_orders, t.catalog).collect())
    fb = sorted(tuple(r) for r in demand.product_demand_forecast(t.shop_orders.repartition(13), t.catalog).collect())
    assert fa == fb


def test_summaries_add_up(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    fc = demand.product_demand_forecast(t.shop_orders, t.catalog)
    s = demand.demand_summary(fc).first()
    assert s.high + s.medium + s.low == s.products == t.catalog.count()
    cat = demand.category_demand(fc).agg(F.sum("products"), F.sum("high_demand")).first()
    assert (cat[0], cat[1]) == (s.products, s.high)
    rec = inventory.recommendation_summary(inventory.inventory_recommendations(t.shop_orders, t.catalog)).first()
    assert rec.high + rec.medium + rec.low == rec.products
    tr = trends.trend_summary(trends.product_trends(trends.monthly_product_sales(t.shop_orders, t.catalog))).first()
    assert tr.rising + tr.declining + tr.stable == tr.analysed
    shares = reports.shipping_mode_distribution(t.shop_orders, t.catalog, t.shoppers).agg(F.sum("share")).first()[0]
    assert abs(shares - 100.0) < 1e-9


def test_top_k_cuts_on_ties_by_name(spark):
    from attar.sources.tables import SCHEMAS
    catalog = spark.createDataFrame([(f"P{i}", n, None, None, 10.0, "T", 5) for i, n in
                                     enumerate(["b", "a", "c", "a ", "d", "e", "f", "g", "h", "i", "j", "k"])],
                                    SCHEMAS["catalog"])
    shoppers = spark.createDataFrame([("C", None, None, None, "Town")], SCHEMAS["shoppers"])
    orders = spark.createDataFrame([(f"O{i}", "01/01/2025", None, None, None, "Completed", "C", f"P{i}", 1)
                                    for i in range(12)], SCHEMAS["shop_orders"])
    top = reports.top_products(orders, catalog, shoppers).collect()
    assert [r.name for r in top] == ["a", "a ", "b", "c", "d", "e", "f", "g", "h", "i"]
    bottom = reports.bottom_products(orders, catalog, shoppers).collect()
    assert [r.name for r in bottom] == ["a", "a ", "b", "c", "d"]

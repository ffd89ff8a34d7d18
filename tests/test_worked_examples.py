"""Hand-derived results on tiny inputs, including the shop's own pinned planner cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attar.operators import demand, inventory, kpis, ledger, pricing, reports, trends
from attar.plans import ingest
from attar.sources.tables import SCHEMAS
from tests.fixtures import shop_frames


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_product_demand_forecast(spark):
    catalog, orders, _ = shop_frames(spark)
    got = rows_by(demand.product_demand_forecast(orders, catalog), "product_id")
    expected = {
        "P2": (11, 11, 2, 660.0, 60.8, "Very High", 85.4, 9.4, "URGENT"),
        "P1": (8, 3, 2, 320.0, 44.1, "Very High", 77.0, 6.9, "URGENT"),
        "P3": (0, 0, 0, 0.0, 0.0, "Low", 5.0, 0.0, "NEW_PRODUCT"),
    }
    cols = ["total_sold", "recent_sales", "sales_frequency", "total_revenue", "demand_score", "likelihood",
            "likelihood_percent", "predicted_30day_sales", "action"]
    for pid, values in expected.items():
        assert tuple(got[pid][c] for c in cols) == values, pid
    assert got["P3"]["avg_order_size"] is None


def test_forecast_views(spark):
    catalog, orders, _ = shop_frames(spark)
    fc = demand.product_demand_forecast(orders, catalog)
    cat = rows_by(demand.category_demand(fc), "product_type")
    assert (cat["TypeA"]["products"], cat["TypeA"]["avg_likelihood"], cat["TypeA"]["predicted_units"],
            cat["TypeA"]["high_demand"]) == (2, 81.2, 16.3, 2)
    assert (cat["TypeB"]["products"], cat["TypeB"]["avg_likelihood"], cat["TypeB"]["predicted_units"],
            cat["TypeB"]["high_demand"]) == (1, 5.0, 0.0, 0)
    s = demand.demand_summary(fc).first()
    assert (s.products, s.high, s.medium, s.low, s.predicted_units) == (3, 2, 0, 1, 16.3)
    top = demand.top_demand_products(fc).collect()
    assert [r.product_id for r in top] == ["P2", "P1", "P3"] and [r.rank for r in top] == [1, 2, 3]


def test_no_valid_dates_gives_no_rows(spark):
    catalog, orders, _ = shop_frames(spark)
    no_orders = orders.limit(0)
    assert demand.product_demand_forecast(no_orders, catalog).count() == 0
    bad_dates = orders.withColumn("order_date", F.lit("31/02/2025"))
    assert demand.product_demand_forecast(bad_dates, catalog).count() == 0


@pytest.mark.parametrize("pct,stock,predicted,expected", [
    (90.0, 10, 100.0, "URGENT"), (10.0, 100, 2.0, "EXCESS"), (75.0, 19, 1.0, "URGENT"),
    (74.99, 19, 100.0, "PRIORITY"), (65.0, 100, 51.0, "PRIORITY"), (65.0, 100, 50.0, "STRONG"),
    (60.0, None, 0.0, "STRONG"), (40.0, 5, 0.0, "MODERATE"), (25.0, 5, 0.0, "LOW"),
    (24.9, 51, 0.0, "EXCESS"), (24.9, 50, 0.0, "MINIMAL"), (24.9, None, 0.0, "MINIMAL"),
])
def test_restock_rule_table(spark, pct, stock, predicted, expected):
    df = spark.createDataFrame([(pct, stock, predicted)], "pct double, stock bigint, predicted double")
    action = demand.restock_action(F.col("pct"), F.col("predicted"), F.col("stock"), F.lit(True))
    assert df.select(action).first()[0] == expected


def test_product_trends(spark):
    catalog, orders, _ = shop_frames(spark)
    t = trends.product_trends(trends.monthly_product_sales(orders, catalog)).collect()
    assert len(t) == 1
    r = t[0]
    assert (r.product_id, r.trend, r.score, r.slope, r.avg_monthly, r.last_units, r.months) == \
        ("P2", "Declining Strong", 19.1, -3.0, 5.5, 4, 2)


def test_inventory_recommendations(spark):
    catalog, orders, _ = shop_frames(spark)
    got = rows_by(inventory.inventory_recommendations(orders, catalog), "product_id")
    assert (got["P2"]["score"], got["P2"]["rec_type"], got["P2"]["priority"]) == (27.4, "urgent_restock", "high")
    assert (got["P1"]["score"], got["P1"]["rec_type"]) == (26.8, "standard_inventory")
    assert (got["P3"]["score"], got["P3"]["rec_type"]) == (7.0, "new_product_promotion")
    s = inventory.recommendation_summary(inventory.inventory_recommendations(orders, catalog)).first()
    assert (s.products, s.high, s.medium, s.low) == (3, 1, 0, 2)


def test_business_metrics(spark):
    catalog, orders, _ = shop_frames(spark)
    m = kpis.business_metrics(orders, catalog).first()
    assert (m.revenue, m.orders, m.avg_order_value, m.profit) == (980.0, 4, 245.0, -4412.0)
    hints = kpis.dashboard_insights(kpis.business_metrics(orders, catalog)).first()
    assert hints.orders_for_5000 is None and hints.orders_for_25000 is None


def test_price_quote(spark):
    catalog, _, _ = shop_frames(spark)
    req = spark.createDataFrame([(1, dt.datetime(2025, 7, 1), None, "TypeA", "premium", 3, None, None, None),
                                 (2, dt.datetime(2025, 7, 1), None, None, "Budget", None, None, None, None),
                                 (3, dt.datetime(2025, 7, 1), None, "typea", "vip", 2, None, None, None)],
                                SCHEMAS["price_requests"])
    got = rows_by(pricing.price_quotes(req, catalog), "request_id")
    assert (got[1]["unit_price"], got[1]["total"], got[1]["margin"]) == (57.5, 172.5, 35)
    assert (got[2]["unit_price"], got[2]["quantity"], got[2]["total"], got[2]["margin"]) == (57.0, 1, 57.0, 25)
    assert (got[3]["unit_price"], got[3]["total"], got[3]["margin"]) == (50.0, 100.0, 25)


def _ledger_days(spark, days):
    rows = []
    for i, (day, total) in enumerate(days):
        ts = dt.datetime.combine(day, dt.time(10, 0))
        rows.append((f"NL-{i}", ts, "Retail", total, 1.0, 1.0, "6ml", total, 0.0, None, 0.0, None,
                     "Cash", "Pick Up", 0.0, ts))
    return spark.createDataFrame(rows, SCHEMAS["ledger"])


def test_profit_forecast_worked_example(spark):
    start = dt.date(2025, 3, 1)
    days = [(start + dt.timedelta(days=2 * i), 100.0 * (i + 1)) for i in range(14)]  # gaps between days
    ledger_df = _ledger_days(spark, days)
    april = ledger.profit_forecast_30d(ledger_df, as_of=dt.date(2025, 4, 10)).first()
    assert (april.avg_daily_profit, april.base, april.trend, april.velocity, april.confidence) == \
        (450.0, 13500.0, 27000.0, 175.0, 50.0)
    assert april.predicted_profit == 40500.0 and april.direction == "increasing" and april.orders == 14
    december = ledger.profit_forecast_30d(ledger_df, as_of=dt.date(2025, 12, 1)).first()
    assert december.predicted_profit == 45225.0 and december.seasonal_factor == 1.35


def test_profit_forecast_needs_two_days(spark):
    one_day = _ledger_days(spark, [(dt.date(2025, 3, 1), 100.0)])
    assert ledger.profit_forecast_30d(one_day).count() == 0
    slope = ledger.profit_trend_slope(ledger.trailing_active_days(ledger.daily_sales(one_day))).first()
    assert (slope.days, slope.slope, slope.direction) == (1, None, None)


def test_family_demand_tiers(spark):
    rows = []
    # 30 oil orders of 3 units in size 6ml on the as-of day: 0.4*90 + 0.3*30 + 0.2*3 + 0.1*10 = 46.6 -> Medium.
    for i in range(30):
        ts = dt.datetime(2025, 6, 30, 9, 0)
        rows.append((f"A{i}", ts, "Retail", 100.0, 3.0, 3.0, "6ml", 30.0, None, None, None, None,
                     "Cash", "Pick Up", 0.0, ts))
    # One splash order of 2.5 units 100 days earlier: units truncate to 2; 0.8 + 0.3 + 0.5 + 0.2 = 1.8 -> Low.
    ts = dt.datetime(2025, 3, 22, 9, 0)
    rows.append(("B", ts, "Retail", 50.0, 2.5, 0.0, None, None, 2.5, 20.0, None, None, "Cash", "Pick Up", 0.0, ts))
    df = spark.createDataFrame(rows, SCHEMAS["ledger"])
    got = {(r.category, r.detail): r for r in ledger.family_demand_forecast(df).collect()}
    oil = got[("Perfume Oil", "6ml")]
    assert (oil.units, oil.orders, oil.avg_quantity, oil.score, oil.tier) == (90, 30, 3.0, 46.6, "Medium")
    splash = got[("Body Splash", "All Body Splashes")]
    assert (splash.units, splash.orders, splash.score, splash.tier) == (2, 1, 1.8, "Low")
    assert ("Boxed Perfume", "All Boxed Perfumes") not in got


def test_forecast_per_series_equals_forecast_of_each_series(spark):
    from attar.sources.tables import ShopTables
    from tests.conftest import data_dir
    ledger_df = ShopTables(spark, data_dir("sf0.01")).ledger
    as_of = dt.date(2025, 6, 30)
    per = {r.order_type: r for r in ledger.profit_forecast_30d(ledger_df, as_of=as_of, by=("order_type",)).collect()}
    assert len(per) >= 2
    for order_type, row in per.items():
        alone = ledger.profit_forecast_30d(ledger_df.where(F.col("order_type") == order_type), as_of=as_of).first()
        assert row.asDict() == {"order_type": order_type, **alone.asDict()}
    series = ("order_type",)
    slopes = ledger.profit_trend_slope(
        ledger.trailing_active_days(ledger.daily_sales(ledger_df, by=series), by=series), by=series).collect()
    for r in slopes:
        one = ledger_df.where(F.col("order_type") == r.order_type)
        alone = ledger.profit_trend_slope(ledger.trailing_active_days(ledger.daily_sales(one))).first()
        assert (r.days, r.slope, r.direction) == (alone.days, alone.slope, alone.direction)


def test_month_with_only_null_quantities_sells_nothing(spark):
    catalog = spark.createDataFrame([("P1", "Rose")], "product_id string, name string")
    orders = spark.createDataFrame([("P1", "01/01/2025", 8), ("P1", "01/02/2025", 4), ("P1", "01/03/2025", None)],
                                   "product_id string, order_date string, quantity long")
    monthly = trends.monthly_product_sales(orders, catalog)
    assert [r.units for r in monthly.orderBy("month").collect()] == [8, 4, 0]
    r = trends.product_trends(monthly).first()
    assert (r.slope, r.avg_monthly, r.last_units, r.months) == (-4.0, 4.0, 0, 3)


def test_monthly_orders_count_the_undated_rows(spark):
    # Made-up orders: two in March, one in April, three without a valid date, and one of an unknown product.
    dates = [("P", "01/03/2025"), ("P", "9/3/2025"), ("P", "30/04/2025"), ("P", "31/02/2025"), ("P", "n/a"), ("P", None), ("X", "n/a")]
    orders = spark.createDataFrame([(p, "C", d) for p, d in dates], "product_id string, customer_id string, order_date string")
    catalog = spark.createDataFrame([("P", "Amber")], "product_id string, name string")
    shoppers = spark.createDataFrame([("C", "Accra")], "customer_id string, city string")
    counts = reports.monthly_order_counts(orders, catalog, shoppers)
    assert {r.month: r.orders for r in counts.collect()} == {dt.date(2025, 3, 1): 2, dt.date(2025, 4, 1): 1, None: 3}
    assert reports.undated_orders(counts).first()[0] == 3
    assert reports.undated_orders(counts.where("month is not null")).first()[0] == 0


def test_order_uploads_without_a_required_column_are_refused(spark, tmp_path):
    # A made-up upload whose header lacks everything but the order id.
    lines = [(1, 1, "orders", 0, "order_id"), (2, 1, "orders", 1, "SO-1")]
    schema = SCHEMAS["csv_lines"]
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "csv_lines.parquet"))
    with pytest.raises(ValueError, match="lack required columns"):
        ingest.ingest_orders_csv(spark, str(tmp_path))

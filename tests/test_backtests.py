"""Backtests equal the forecasts run separately on tables cut off at each date, and later rows change nothing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from attar.operators import backtests, ledger as L
from attar.operators.demand import product_demand_forecast
from attar.operators.sales import with_order_day
from attar.sources.tables import ShopTables


def test_profit_backtest_equals_separate_forecasts(spark, sf001):
    ledger = ShopTables(spark, sf001).ledger
    rows = backtests.profit_forecast_backtest(L.daily_sales(ledger)).orderBy("cutoff").collect()
    assert len(rows) == 11
    day = F.to_date("order_date")
    for row in (rows[0], rows[4], rows[-1]):
        known = L.profit_forecast_30d(ledger.where(day <= F.lit(row.cutoff)), as_of=row.cutoff).first()
        assert row.predicted_profit == known.predicted_profit
        after = ledger.where((day > F.lit(row.cutoff)) & (day <= F.lit(row.cutoff + timedelta(days=30))))
        assert abs(row.actual_profit - 0.6 * after.agg(F.sum("total_price")).first()[0]) < 1e-4
        assert row.error == row.predicted_profit - row.actual_profit
    early = backtests.profit_forecast_backtest(L.daily_sales(ledger.where(day <= F.lit(rows[4].cutoff + timedelta(days=30)))))
    assert early.where(F.col("cutoff") == F.lit(rows[4].cutoff)).first() == rows[4]


def test_demand_backtest_equals_the_forecast_of_a_truncated_table(spark, sf0001):
    t = ShopTables(spark, sf0001)
    cutoff = date(2024, 12, 31)
    compared = backtests.product_forecast_comparison(t.shop_orders, t.catalog).where(F.col("cutoff") == F.lit(cutoff))
    known = with_order_day(t.shop_orders).where(F.col("order_day") <= F.lit(cutoff)).drop("order_day")
    forecast = product_demand_forecast(known, t.catalog).select("product_id", "predicted_30day_sales")
    both = compared.join(forecast, "product_id")
    assert both.count() == t.catalog.count()
    assert both.where(F.abs(F.col("predicted_units") - F.col("predicted_30day_sales")) > 0.0500001).isEmpty()


def test_no_month_with_a_later_month_gives_no_rows(spark, sf0001):
    t = ShopTables(spark, sf0001)
    assert backtests.demand_forecast_backtest(backtests.product_forecast_comparison(t.shop_orders.limit(0), t.catalog)).collect() == []
    assert backtests.profit_forecast_backtest(L.daily_sales(t.ledger.limit(0))).collect() == []

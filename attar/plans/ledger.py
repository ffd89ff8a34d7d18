"""Jobs over the wide sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attar.operators import backtests
from attar.operators import ledger as L
from attar.session import checkpoint_root
from attar.sources.tables import ShopTables


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).ledger


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return L.daily_sales(_ledger(spark, root))


def trailing_active_days(spark: SparkSession, root: str) -> DataFrame:
    return L.trailing_active_days(L.daily_sales(_ledger(spark, root)))


def profit_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    return L.profit_trend_slope(trailing_active_days(spark, root))


def profit_velocity(spark: SparkSession, root: str) -> DataFrame:
    return L.profit_velocity(trailing_active_days(spark, root))


def profit_forecast_30d(spark: SparkSession, root: str) -> DataFrame:
    return L.profit_forecast_30d(_ledger(spark, root))


def family_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.family_lines(_ledger(spark, root))


def family_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return L.family_demand_forecast(_ledger(spark, root))


def family_forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    ledger = _ledger(spark, root)
    return L.family_forecast_summary(L.family_demand_forecast(ledger), ledger)


def top_families(spark: SparkSession, root: str) -> DataFrame:
    return L.top_families(family_demand_forecast(spark, root))


def order_type_patterns(spark: SparkSession, root: str) -> DataFrame:
    return L.order_type_patterns(_ledger(spark, root))


def retail_vs_wholesale(spark: SparkSession, root: str) -> DataFrame:
    return L.retail_vs_wholesale(_ledger(spark, root))


def ledger_metrics(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_metrics(_ledger(spark, root))


def ledger_dashboard_insights(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_dashboard_insights(L.ledger_metrics(_ledger(spark, root)))


def ledger_report_summary(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_report_summary(_ledger(spark, root))


def profit_forecast_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day profit forecast for each order type as stored, to compare retail with wholesale."""
    return L.profit_forecast_30d(_ledger(spark, root), by=("order_type",))


def monthly_ledger_sales(spark: SparkSession, root: str) -> DataFrame:
    return L.monthly_ledger_sales(daily_sales(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return L.payment_method_mix(_ledger(spark, root))


def profit_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Test the profit forecast on every past month's end; the ledger is read once, into a row a day."""
    checkpoint_root(spark)
    return backtests.profit_forecast_backtest(daily_sales(spark, root).checkpoint())

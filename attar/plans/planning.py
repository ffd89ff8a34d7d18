"""Jobs for order profit, break-even, profit-target planning and price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attar.operators import kpis, planning, pricing, profiling
from attar.sources.tables import ShopTables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return profiling.clean_ledger(ShopTables(spark, root).ledger)


def order_profit(spark: SparkSession, root: str) -> DataFrame:
    return planning.order_profit(_clean(spark, root))


def profit_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    return planning.profit_by_order_type(_clean(spark, root))


def break_even_baseline(spark: SparkSession, root: str) -> DataFrame:
    return planning.break_even_analysis(planning.order_profit(_clean(spark, root)))


def profit_scenarios(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return planning.profit_scenarios(t.profit_targets, break_even_baseline(spark, root))


def profit_target_plan(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    live = kpis.business_metrics(t.shop_orders, t.catalog)
    return planning.profit_target_plan(t.profit_targets, live, break_even_baseline(spark, root))


def price_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return pricing.price_quotes(t.price_requests, t.catalog)

"""Jobs over the order rows, the catalog and the customers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.operators import backtests, baskets, customers, demand, inventory, kpis, reports, sales, trends
from attar.session import checkpoint_root, new_run_dir
from attar.sources.sinks import write_table
from attar.sources.tables import ShopTables


def priced_orders(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.priced_orders(t.shop_orders, t.catalog)


def matched_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.matched_sales(t.shop_orders, t.catalog)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.order_details(t.shop_orders, t.shoppers, t.catalog)


def sales_star(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.sales_star(t.shop_orders, t.catalog, t.shoppers)


def catalog_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.catalog_sales(t.shop_orders, t.catalog)


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.recent_sales(ShopTables(spark, root).shop_orders)


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.low_stock_products(ShopTables(spark, root).catalog)


def product_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.product_lookup(t.price_requests, t.catalog)


def business_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return kpis.business_metrics(t.shop_orders, t.catalog)


def dashboard_insights(spark: SparkSession, root: str) -> DataFrame:
    return kpis.dashboard_insights(business_metrics(spark, root))


def inventory_overview(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return kpis.inventory_overview(t.catalog, t.shop_orders)


def profitability_features(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return kpis.profitability_features(t.shop_orders, t.catalog)


def regional_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return kpis.regional_monthly_metrics(t.shop_orders, t.catalog, t.shoppers)


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approx_distinct_buyers(ShopTables(spark, root).shop_orders)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.top_products(t.shop_orders, t.catalog, t.shoppers)


def bottom_products(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.bottom_products(t.shop_orders, t.catalog, t.shoppers)


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.top_cities(t.shop_orders, t.catalog, t.shoppers)


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_orders(ShopTables(spark, root).shop_orders)


def shipping_mode_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.shipping_mode_distribution(t.shop_orders, t.catalog, t.shoppers)


def monthly_order_trend(spark: SparkSession, root: str) -> DataFrame:
    """Joined-sales order rows per calendar month, for rows with a valid date.

    How many rows were left out for want of one is written to ``dropped_rows`` in
    the run's output folder.
    """
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    counts = reports.monthly_order_counts(t.shop_orders, t.catalog, t.shoppers).checkpoint()
    write_table(reports.undated_orders(counts), os.path.join(new_run_dir(spark, "monthly_order_trend"), "dropped_rows"))
    return counts.where("month is not null")


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """The sales report; its sections read one small checkpointed table of totals, so the orders are read once."""
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    return reports.sales_report(reports.report_totals(t.shop_orders, t.catalog, t.shoppers).checkpoint())


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return reports.star_integrity_report(t.shop_orders, t.catalog, t.shoppers)


def product_sales_stats(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return demand.product_sales_stats(t.shop_orders, t.catalog)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return demand.product_demand_forecast(t.shop_orders, t.catalog)


def restock_actions(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return demand.restock_actions(t.shop_orders, t.catalog)


def category_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.category_demand(product_demand_forecast(spark, root))


def demand_summary(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_summary(product_demand_forecast(spark, root))


def top_demand_products(spark: SparkSession, root: str) -> DataFrame:
    return demand.top_demand_products(product_demand_forecast(spark, root))


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return trends.monthly_product_sales(t.shop_orders, t.catalog)


def monthly_unit_slope(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_unit_slope(monthly_product_sales(spark, root))


def product_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends.product_trends(monthly_product_sales(spark, root))


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_summary(product_trends(spark, root))


def trend_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_leaderboards(product_trends(spark, root))


def inventory_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return inventory.inventory_recommendations(t.shop_orders, t.catalog)


def recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    return inventory.recommendation_summary(inventory_recommendations(spark, root))


def top_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return inventory.top_recommendations(inventory_recommendations(spark, root))


def customer_purchases(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return sales.customer_purchases(t.shop_orders, t.catalog, t.shoppers)


def demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Test the demand forecast on every past month's end; the comparison of each product is written beside the summary."""
    t = ShopTables(spark, root)
    path = os.path.join(new_run_dir(spark, "demand_backtest"), "products")
    return backtests.demand_forecast_backtest(spark.read.parquet(write_table(
        backtests.product_forecast_comparison(t.shop_orders, t.catalog), path)))


def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean sales table, a folder for each month, and set rows without a valid date aside."""
    t = ShopTables(spark, root)
    out = new_run_dir(spark, "sales_fact")
    dated, undated = sales.dated_and_undated(t.shop_orders)
    write_table(undated, os.path.join(out, "undated_rows"))
    fact = sales.sales_fact(dated, t.catalog)
    # Rebalancing gives each month as many files as its size needs.
    (fact.withColumn("month", F.trunc("order_date", "month")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(os.path.join(out, "sales")))
    return spark.read.parquet(os.path.join(out, "sales")).select(*fact.columns)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Who comes back; the orders are reduced once, to a checkpointed row for each customer and month."""
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    return customers.customer_retention(customers.active_months(t.shop_orders, t.catalog, t.shoppers).checkpoint())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return customers.customer_segments(customer_purchases(spark, root).checkpoint())


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """What is bought with what; the orders are reduced once, to the checkpointed items of each basket."""
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    return baskets.products_bought_together(baskets.basket_items(t.shop_orders, t.catalog).checkpoint())

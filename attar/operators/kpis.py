"""Headline KPIs over the order rows and the catalog.

Revenue is always units times catalog price. Order rows are first reduced to
one row per product (a map-side combined aggregate), then joined to the
catalog, so the join and the shuffle are as small as the catalog however many
order rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.functions import money_sum, r2, round_half_even
from attar.operators.sales import product_totals, with_order_day
from attar.operators.sql_snippets import day_first, money


@dataclass(frozen=True)
class CostModel:
    """Cost of goods as a share of revenue, and fixed costs charged once."""

    cogs_rate: float = 0.4
    fixed_costs: float = 5000.0


def _revenue_by_product(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product key: order rows, units and revenue (NULL revenue for unknown products)."""
    totals = product_totals(orders)
    prices = catalog.select("product_id", "unit_price")
    return (totals.join(prices, "product_id", "left")
            .withColumn("revenue", F.col("units") * F.col("unit_price")))


def business_metrics(orders: DataFrame, catalog: DataFrame, costs: CostModel = CostModel()) -> DataFrame:
    """Revenue, orders, average order value, profit, margin and profit per order (one row)."""
    totals = _revenue_by_product(orders, catalog).agg(
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
    revenue, orders_ = F.col("revenue"), F.col("orders")
    profit = revenue - F.lit(costs.cogs_rate) * revenue - F.lit(costs.fixed_costs)
    return (totals.withColumn("profit", profit)
            .select("revenue", "orders",
                    F.when(orders_ > 0, revenue / orders_).otherwise(0.0).alias("avg_order_value"),
                    "profit",
                    F.when(revenue > 0, F.col("profit") / revenue * 100).otherwise(0.0).alias("margin"),
                    F.when(orders_ > 0, F.col("profit") / orders_).otherwise(0.0).alias("profit_per_order")))


BUSINESS_METRICS_SQL = f"""
WITH t AS (
  SELECT coalesce({money('o.quantity * c.unit_price')}, 0.0) AS revenue,
         CAST(count(*) AS BIGINT) AS orders
  FROM shop_orders o LEFT JOIN catalog c ON o.product_id = c.product_id),
p AS (SELECT *, revenue - 0.4 * revenue - 5000.0 AS profit FROM t)
SELECT revenue, orders,
       CASE WHEN orders > 0 THEN revenue / orders ELSE 0.0 END AS avg_order_value,
       profit,
       CASE WHEN revenue > 0 THEN profit / revenue * 100 ELSE 0.0 END AS margin,
       CASE WHEN orders > 0 THEN profit / orders ELSE 0.0 END AS profit_per_order
FROM p
"""


def dashboard_insights(metrics: DataFrame, targets: tuple[float, float] = (5000.0, 25000.0)) -> DataFrame:
    """Margin, profit per order and the orders needed to earn each target (one row).

    ``metrics`` is the output of :func:`business_metrics`. The order counts are
    ``max(1, round(target / p))`` with halves to even, NULL unless ``p > 0``.
    """
    p = F.col("profit_per_order")

    def needed(target: float) -> Column:
        return F.when(p > 0, F.greatest(F.lit(1.0), round_half_even(F.lit(target) / p, 0))).cast("long")

    return metrics.select(r2("margin").alias("margin"), r2(p).alias("profit_per_order"),
                          *[needed(t).alias(f"orders_for_{int(t)}") for t in targets])


DASHBOARD_INSIGHTS_SQL = f"""
WITH m AS ({BUSINESS_METRICS_SQL})
SELECT round_even(margin * 100.0, 0) / 100.0 AS margin,
       round_even(profit_per_order * 100.0, 0) / 100.0 AS profit_per_order,
       CASE WHEN profit_per_order > 0 THEN CAST(greatest(1.0, round_even(5000.0 / profit_per_order, 0)) AS BIGINT) END AS orders_for_5000,
       CASE WHEN profit_per_order > 0 THEN CAST(greatest(1.0, round_even(25000.0 / profit_per_order, 0)) AS BIGINT) END AS orders_for_25000
FROM m
"""


def inventory_overview(catalog: DataFrame, orders: DataFrame, low_stock_below: int = 10) -> DataFrame:
    """Product count, revenue of matched sales, low-stock count and distinct product types (one row)."""
    revenue = (_revenue_by_product(orders.where(F.col("product_id").isNotNull()), catalog)
               .agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    counts = catalog.agg(F.count(F.lit(1)).alias("products"),
                         F.count_if(F.col("stock") < low_stock_below).alias("low_stock"),
                         F.count_distinct("type").alias("product_types"))
    return counts.crossJoin(revenue).select("products", "revenue", "low_stock", "product_types")


INVENTORY_OVERVIEW_SQL = f"""
WITH r AS (SELECT coalesce({money('o.quantity * c.unit_price')}, 0.0) AS revenue
           FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id),
     k AS (SELECT CAST(count(*) AS BIGINT) AS products,
                  CAST(count(*) FILTER (WHERE stock < 10) AS BIGINT) AS low_stock,
                  CAST(count(DISTINCT type) AS BIGINT) AS product_types FROM catalog)
SELECT products, revenue, low_stock, product_types FROM k, r
"""


def profitability_features(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Shop-level inputs for profit planning (one row); the orders are read once, for both keys."""
    per_key = (orders.groupingSets([["product_id"], ["customer_id"]], "product_id", "customer_id")
               .agg((F.grouping("product_id") == 0).alias("by_product"), F.count(F.lit(1)).alias("orders"),
                    F.sum("quantity").alias("units")))
    priced = per_key.join(catalog.select("product_id", "unit_price"), "product_id", "left")
    totals = priced.agg(
        F.coalesce(money_sum(F.col("units") * F.col("unit_price")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("by_product"), F.col("orders"))), F.lit(0)).alias("orders"),
        F.count("product_id").alias("products"), F.count("customer_id").alias("customers"))
    price = catalog.agg(F.avg("unit_price").alias("avg_catalog_price"))
    o, c = F.col("orders"), F.col("customers")
    return (totals.crossJoin(price)
            .select("revenue", "orders",
                    F.when(o > 0, F.col("revenue") / o).otherwise(0.0).alias("avg_order_value"),
                    "customers", "products",
                    F.when(c > 0, o / c).otherwise(0.0).alias("orders_per_customer"),
                    "avg_catalog_price"))


PROFITABILITY_FEATURES_SQL = f"""
WITH t AS (SELECT coalesce({money('o.quantity * c.unit_price')}, 0.0) AS revenue,
                  CAST(count(*) AS BIGINT) AS orders,
                  CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
                  CAST(count(DISTINCT o.product_id) AS BIGINT) AS products
           FROM shop_orders o LEFT JOIN catalog c ON o.product_id = c.product_id),
     p AS (SELECT avg(unit_price) AS avg_catalog_price FROM catalog)
SELECT revenue, orders, CASE WHEN orders > 0 THEN revenue / orders ELSE 0.0 END AS avg_order_value,
       customers, products,
       CASE WHEN customers > 0 THEN orders / customers ELSE 0.0 END AS orders_per_customer,
       avg_catalog_price
FROM t, p
"""


def regional_monthly_metrics(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, units and revenue per customer region and month, for dated order rows."""
    joined = (with_order_day(orders).join(shoppers.select("customer_id", "region"), "customer_id", "left")
              .join(catalog.select("product_id", "unit_price"), "product_id", "left")
              .withColumn("revenue", F.col("quantity") * F.col("unit_price")))
    # Undated rows are dropped through an aggregate column, so each date is parsed once.
    return (joined.groupBy("region", F.trunc("order_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"), F.count("order_day").alias("_dated"))
            .where(F.col("_dated") > 0).drop("_dated"))


REGIONAL_MONTHLY_METRICS_SQL = f"""
WITH d AS (SELECT *, {day_first('order_date')} AS order_day FROM shop_orders)
SELECT s.region, date_trunc('month', d.order_day)::DATE AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(d.quantity) AS BIGINT) AS units,
       coalesce({money('d.quantity * c.unit_price')}, 0.0) AS revenue
FROM d LEFT JOIN shoppers s ON d.customer_id = s.customer_id
       LEFT JOIN catalog c ON d.product_id = c.product_id
WHERE d.order_day IS NOT NULL
GROUP BY 1, 2
"""


def approx_distinct_buyers(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact order rows and HyperLogLog++ estimates of distinct customers and products."""
    return (with_order_day(orders).groupBy(F.trunc("order_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", relative_error).alias("customers"),
                 F.approx_count_distinct("product_id", relative_error).alias("products"),
                 F.count("order_day").alias("_dated"))
            .where(F.col("_dated") > 0).drop("_dated"))



DASHBOARD_SNAPSHOT_SQL = f"""
SELECT o.products, o.revenue, o.low_stock, o.product_types, i.margin, i.profit_per_order, i.orders_for_5000,
       i.orders_for_25000
FROM ({INVENTORY_OVERVIEW_SQL}) o, ({DASHBOARD_INSIGHTS_SQL}) i
"""

"""Which products will sell in the next 30 days, and which need restocking.

A first pass over the date column alone finds the newest and oldest valid date.
The second reduces the order rows to one row per product, with partial sums on
each task. The catalog is then the driving side of a left join, so unsold
products are scored too.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attar.functions import div_round_half_even, first_match, r1, r2
from attar.operators.common import top_k_ranked
from attar.operators.sales import with_order_day
from attar.operators.sql_snippets import day_first


@dataclass(frozen=True)
class DemandRules:
    """Weights and cut-offs of the demand score; defaults suit the shop's history."""

    recent_days: int = 30
    horizon_days: int = 30
    scarcity_stock: float = 50.0
    cheap_price: float = 80.0


def _date_bounds(orders: DataFrame) -> tuple[date | None, date | None]:
    """Newest and oldest valid order date; reads only the date column."""
    return tuple(with_order_day(orders).agg(F.max("order_day"), F.min("order_day")).first())


def _product_stats(orders: DataFrame, catalog: DataFrame, newest: date | None, recent_days: int) -> DataFrame:
    dated = F.col("order_day").isNotNull()
    recent = F.col("order_day") >= F.date_sub(F.lit(newest).cast("date"), recent_days)
    # Undated rows are dropped through an aggregate column, so each date is parsed once.
    return (with_order_day(orders).groupBy("product_id")
            .agg(F.sum(F.when(dated, F.col("quantity"))).alias("units"),
                 F.count("order_day").alias("orders"),
                 F.count(F.when(dated, F.col("quantity"))).alias("quantities"),
                 F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).alias("recent_units"))
            .where(F.col("orders") > 0)
            .join(catalog.select("product_id", "unit_price"), "product_id")
            .select("product_id", "units", (F.col("units") * F.col("unit_price")).alias("revenue"),
                    F.try_divide(F.col("units"), F.col("quantities")).alias("avg_order_size"),
                    "orders", "recent_units"))


def product_sales_stats(orders: DataFrame, catalog: DataFrame, rules: DemandRules = DemandRules()) -> DataFrame:
    """Per sold product (valid dates, known keys): units, revenue, mean order size, orders, recent units."""
    newest, _ = _date_bounds(orders)
    return _product_stats(orders, catalog, newest, rules.recent_days)


PRODUCT_SALES_STATS_SQL = f"""
WITH v AS (SELECT product_id, quantity, {day_first('order_date')} AS day FROM shop_orders),
b AS (SELECT max(day) AS newest FROM v)
SELECT v.product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * c.unit_price) AS revenue,
       avg(quantity) AS avg_order_size, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity) FILTER (WHERE day >= (SELECT newest FROM b) - INTERVAL 30 DAY), 0) AS BIGINT) AS recent_units
FROM v JOIN catalog c ON v.product_id = c.product_id
WHERE day IS NOT NULL GROUP BY v.product_id, c.unit_price
"""


def restock_action(pct: Column, predicted: Column, stock: Column, sold: Column) -> Column:
    """First-match restock rule on the unrounded likelihood percent, rounded prediction and stock."""
    rule = first_match([
        ((pct >= 75) & (stock < 20), "URGENT"),
        ((pct >= 65) & (predicted > 0.5 * stock), "PRIORITY"),
        (pct >= 60, "STRONG"),
        (pct >= 40, "MODERATE"),
        (pct >= 25, "LOW"),
        (stock > 50, "EXCESS"),
    ], "MINIMAL")
    return F.when(sold, rule).otherwise(F.lit("NEW_PRODUCT"))


def _forecast_wide(orders: DataFrame, catalog: DataFrame, rules: DemandRules) -> DataFrame:
    newest, oldest = _date_bounds(orders)
    stats = _product_stats(orders, catalog, newest, rules.recent_days)
    span = max(1, (newest - oldest).days) if newest else 1
    stock, price = F.col("stock"), F.col("unit_price")
    scarcity = F.lit(0.5) * F.coalesce(F.greatest(F.lit(0.0), F.lit(rules.scarcity_stock) - stock), F.lit(0.0))
    cheap = F.lit(0.3) * F.coalesce(F.greatest(F.lit(0.0), F.lit(rules.cheap_price) - price), F.lit(0.0))
    units = F.coalesce(F.col("units"), F.lit(0))
    recent = F.coalesce(F.col("recent_units"), F.lit(0))
    n_orders = F.coalesce(F.col("orders"), F.lit(0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    sold = F.col("orders").isNotNull()
    s_sold = F.lit(2) * recent + F.lit(0.5) * units + F.lit(1.5) * n_orders + revenue / 200 + scarcity + cheap
    s_unsold = scarcity + cheap
    s = F.when(sold, s_sold).otherwise(s_unsold)
    tier = first_match([(s >= 40, "Very High"), (s >= 25, "High"), (s >= 10, "Medium")], "Low")
    pct_sold = first_match([
        (s >= 40, F.least(F.lit(95.0), F.lit(75.0) + (s - 40) * 0.5)),
        (s >= 25, F.lit(55.0) + (s - 25) * 1.33),
        (s >= 10, F.lit(30.0) + (s - 10) * 1.67),
    ], F.greatest(F.lit(5.0), s * 3))
    pct = F.when(sold, pct_sold).otherwise(F.greatest(F.lit(5.0), r1(s * 2)))
    predicted = F.when(sold, r1(units.cast("double") / span * rules.horizon_days)).otherwise(F.lit(0.0))
    return (catalog.where(F.lit(newest is not None))  # no valid dates give no rows
            .join(stats, "product_id", "left")
            .select(F.col("product_id"), F.col("name").alias("product_name"), F.col("type").alias("product_type"),
                    stock.alias("current_stock"), price.alias("unit_price"),
                    units.cast("long").alias("total_sold"), recent.cast("long").alias("recent_sales"),
                    n_orders.cast("long").alias("sales_frequency"), r2(revenue).alias("total_revenue"),
                    r1(F.col("avg_order_size")).alias("avg_order_size"), r1(s).alias("demand_score"),
                    F.when(sold, tier).otherwise(F.lit("Low")).alias("likelihood"),
                    pct.alias("_pct"), predicted.alias("predicted_30day_sales"), sold.alias("_sold")))


FORECAST_COLUMNS = ["product_id", "product_name", "product_type", "current_stock", "unit_price", "total_sold",
                    "recent_sales", "sales_frequency", "total_revenue", "avg_order_size", "demand_score",
                    "likelihood", "likelihood_percent", "predicted_30day_sales", "action"]


def product_demand_forecast(orders: DataFrame, catalog: DataFrame, rules: DemandRules = DemandRules()) -> DataFrame:
    """Per catalog product: demand score, likelihood tier and percent, 30-day units and restock action."""
    wide = _forecast_wide(orders, catalog, rules)
    action = restock_action(F.col("_pct"), F.col("predicted_30day_sales"), F.col("current_stock"), F.col("_sold"))
    return wide.withColumn("action", action).withColumn("likelihood_percent", r1("_pct")).select(*FORECAST_COLUMNS)


def restock_actions(orders: DataFrame, catalog: DataFrame, rules: DemandRules = DemandRules()) -> DataFrame:
    """Each catalog product's restock action code, with the inputs the rule read."""
    wide = _forecast_wide(orders, catalog, rules)
    action = restock_action(F.col("_pct"), F.col("predicted_30day_sales"), F.col("current_stock"), F.col("_sold"))
    return wide.select("product_id", r1("_pct").alias("likelihood_percent"), "predicted_30day_sales",
                       F.col("current_stock").alias("stock"), action.alias("action"))


_FORECAST_BASE_SQL = f"""
WITH v AS (SELECT product_id, quantity, {day_first('order_date')} AS day FROM shop_orders),
b AS (SELECT max(day) AS newest, min(day) AS oldest FROM v WHERE day IS NOT NULL),
s AS (SELECT v.product_id, count(*) AS orders, sum(quantity) AS units, avg(quantity) AS aos,
             coalesce(sum(quantity) FILTER (WHERE day >= (SELECT newest FROM b) - INTERVAL 30 DAY), 0) AS recent
      FROM v JOIN catalog c ON v.product_id = c.product_id WHERE day IS NOT NULL GROUP BY v.product_id),
j AS (SELECT c.*, s.orders IS NOT NULL AS sold, CAST(coalesce(s.units, 0) AS DOUBLE) AS u,
             CAST(coalesce(s.recent, 0) AS DOUBLE) AS rc, CAST(coalesce(s.orders, 0) AS DOUBLE) AS n,
             coalesce(CAST(s.units AS DOUBLE) * c.unit_price, 0.0) AS rev, s.aos,
             greatest(1, date_diff('day', b.oldest, b.newest)) AS span,
             0.5 * coalesce(greatest(0.0, 50.0 - stock), 0.0) AS scarcity,
             0.3 * coalesce(greatest(0.0, 80.0 - unit_price), 0.0) AS cheap
      FROM catalog c CROSS JOIN b LEFT JOIN s ON c.product_id = s.product_id WHERE b.newest IS NOT NULL),
k AS (SELECT *, CASE WHEN sold THEN 2 * rc + 0.5 * u + 1.5 * n + rev / 200 + scarcity + cheap
                     ELSE scarcity + cheap END AS sc FROM j),
f AS (SELECT *,
        CASE WHEN NOT sold THEN greatest(5.0, round_even(sc * 2 * 10.0, 0) / 10.0)
             WHEN sc >= 40 THEN least(95.0, 75.0 + (sc - 40) * 0.5)
             WHEN sc >= 25 THEN 55.0 + (sc - 25) * 1.33
             WHEN sc >= 10 THEN 30.0 + (sc - 10) * 1.67
             ELSE greatest(5.0, sc * 3) END AS pct,
        CASE WHEN NOT sold THEN 'Low' WHEN sc >= 40 THEN 'Very High' WHEN sc >= 25 THEN 'High'
             WHEN sc >= 10 THEN 'Medium' ELSE 'Low' END AS likelihood,
        CASE WHEN sold THEN round_even(u / span * 30 * 10.0, 0) / 10.0 ELSE 0.0 END AS pred
      FROM k),
g AS (SELECT *, CASE WHEN NOT sold THEN 'NEW_PRODUCT'
                     WHEN pct >= 75 AND stock < 20 THEN 'URGENT'
                     WHEN pct >= 65 AND pred > 0.5 * stock THEN 'PRIORITY'
                     WHEN pct >= 60 THEN 'STRONG' WHEN pct >= 40 THEN 'MODERATE' WHEN pct >= 25 THEN 'LOW'
                     WHEN stock > 50 THEN 'EXCESS' ELSE 'MINIMAL' END AS action FROM f)
"""

PRODUCT_DEMAND_FORECAST_SQL = _FORECAST_BASE_SQL + """
SELECT product_id, name AS product_name, type AS product_type, stock AS current_stock, unit_price,
       CAST(u AS BIGINT) AS total_sold, CAST(rc AS BIGINT) AS recent_sales, CAST(n AS BIGINT) AS sales_frequency,
       round_even(rev * 100.0, 0) / 100.0 AS total_revenue, round_even(aos * 10.0, 0) / 10.0 AS avg_order_size,
       round_even(sc * 10.0, 0) / 10.0 AS demand_score, likelihood,
       round_even(pct * 10.0, 0) / 10.0 AS likelihood_percent, pred AS predicted_30day_sales, action
FROM g
"""

RESTOCK_ACTIONS_SQL = _FORECAST_BASE_SQL + """
SELECT product_id, round_even(pct * 10.0, 0) / 10.0 AS likelihood_percent, pred AS predicted_30day_sales,
       stock, action FROM g
"""


def _tenths(col: str) -> Column:
    """A value already rounded to one decimal, as an exact count of tenths."""
    return F.rint(F.col(col) * 10).cast("long")


def category_demand(forecast: DataFrame) -> DataFrame:
    """Per product type (NULL as 'unknown'): products, mean likelihood, predicted units, likely sellers.

    Means and sums of the rounded percents are taken over exact tenths, so the
    rounding of a mean never depends on the order rows were added in.
    """
    g = (forecast.groupBy(F.coalesce("product_type", F.lit("unknown")).alias("product_type"))
         .agg(F.count(F.lit(1)).alias("products"), F.sum(_tenths("likelihood_percent")).alias("pct10"),
              F.sum(_tenths("predicted_30day_sales")).alias("pred10"),
              F.count_if(F.col("likelihood_percent") >= 60).alias("high_demand")))
    return g.select("product_type", "products",
                    (div_round_half_even(F.col("pct10"), F.col("products")) / 10.0).alias("avg_likelihood"),
                    (F.col("pred10") / 10.0).alias("predicted_units"), "high_demand")


CATEGORY_DEMAND_SQL = f"""
WITH fc AS ({PRODUCT_DEMAND_FORECAST_SQL}),
t AS (SELECT coalesce(product_type, 'unknown') AS product_type, count(*) AS products,
             sum(CAST(round(likelihood_percent * 10) AS BIGINT)) AS p10,
             sum(CAST(round(predicted_30day_sales * 10) AS BIGINT)) AS q10,
             count(*) FILTER (WHERE likelihood_percent >= 60) AS high_demand
      FROM fc GROUP BY 1)
SELECT product_type, CAST(products AS BIGINT) AS products,
       round_even(CAST(p10 AS DOUBLE) / products, 0) / 10.0 AS avg_likelihood,
       CAST(q10 AS DOUBLE) / 10.0 AS predicted_units, CAST(high_demand AS BIGINT) AS high_demand
FROM t
"""


def demand_summary(forecast: DataFrame) -> DataFrame:
    """Products analysed, counts by likelihood band and total predicted units (one row)."""
    pct = F.col("likelihood_percent")
    return forecast.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(pct >= 60).alias("high"),
        F.count_if((pct >= 30) & (pct < 60)).alias("medium"),
        F.count_if(pct < 30).alias("low"),
        (F.coalesce(F.sum(_tenths("predicted_30day_sales")), F.lit(0)) / 10.0).alias("predicted_units"))


DEMAND_SUMMARY_SQL = f"""
WITH fc AS ({PRODUCT_DEMAND_FORECAST_SQL})
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE likelihood_percent >= 60) AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE likelihood_percent >= 30 AND likelihood_percent < 60) AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE likelihood_percent < 30) AS BIGINT) AS low,
       CAST(coalesce(sum(CAST(round(predicted_30day_sales * 10) AS BIGINT)), 0) AS DOUBLE) / 10.0 AS predicted_units
FROM fc
"""


def top_demand_products(forecast: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products most likely to sell (rounded percent, then product id)."""
    order = [F.desc("likelihood_percent"), F.asc("product_id")]
    return top_k_ranked(forecast, order, k).select("rank", *FORECAST_COLUMNS)


TOP_DEMAND_PRODUCTS_SQL = f"""
WITH fc AS ({PRODUCT_DEMAND_FORECAST_SQL})
SELECT CAST(row_number() OVER (ORDER BY likelihood_percent DESC, product_id) AS INTEGER) AS rank,
       *
FROM fc ORDER BY likelihood_percent DESC, product_id LIMIT 20
"""


PRODUCT_FORECAST_REPORT_SQL = f"SELECT * FROM ({DEMAND_SUMMARY_SQL}) WHERE products > 0"

"""Inventory recommendations from all-time sales, stock on hand and price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.functions import first_match, r2
from attar.operators.common import top_k_ranked
from attar.operators.sales import CATALOG_SALES_SQL, catalog_sales

PRIORITY_ORDER = {"high": 3, "medium": 2, "low": 1}


def inventory_recommendations(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: recommendation score, type, priority and an action sentence."""
    sold = catalog_sales(orders, catalog).select("product_id", "orders", "units")
    df = catalog.select("product_id", "name", "stock", "unit_price").join(sold, "product_id", "left")
    units, n, stock, price = F.col("units"), F.col("orders"), F.col("stock"), F.col("unit_price")
    score = r2(F.lit(0.4) * units + F.lit(0.3) * n
               + F.lit(0.2) * F.coalesce(F.greatest(F.lit(0.0), F.lit(100.0) - stock), F.lit(0.0))
               + F.lit(0.1) * F.coalesce(F.greatest(F.lit(0.0), F.lit(100.0) - price), F.lit(0.0)))
    rules = [(units == 0, ("new_product_promotion", "low")),
             ((stock < 10) & (units > 5), ("urgent_restock", "high")),
             (n > 3, ("high_demand_monitor", "medium"))]
    rec_type = first_match([(c, v[0]) for c, v in rules], "standard_inventory")
    priority = first_match([(c, v[1]) for c, v in rules], "low")
    text = (F.when(rec_type == "new_product_promotion",
                   F.format_string("Promote %s: no sales yet", F.coalesce("name", "product_id")))
            .when(rec_type == "urgent_restock",
                  F.format_string("Restock %s now: %d in stock after %d units sold",
                                  F.coalesce("name", "product_id"), stock, units))
            .when(rec_type == "high_demand_monitor",
                  F.format_string("Watch %s: %d orders so far", F.coalesce("name", "product_id"), n))
            .otherwise(F.format_string("Keep %s at the usual stock level", F.coalesce("name", "product_id"))))
    return df.select("product_id", "name", "units", "orders", "stock", "unit_price", score.alias("score"),
                     rec_type.alias("rec_type"), priority.alias("priority"), text.alias("action_text"))


INVENTORY_RECOMMENDATIONS_SQL = f"""
WITH s AS ({CATALOG_SALES_SQL}),
j AS (SELECT c.product_id, c.name, s.units, s.orders, c.stock, c.unit_price FROM catalog c JOIN s USING (product_id))
SELECT product_id, name, units, orders, stock, unit_price,
  round_even((0.4 * units + 0.3 * orders + 0.2 * coalesce(greatest(0.0, 100.0 - stock), 0.0)
              + 0.1 * coalesce(greatest(0.0, 100.0 - unit_price), 0.0)) * 100.0, 0) / 100.0 AS score,
  CASE WHEN units = 0 THEN 'new_product_promotion' WHEN stock < 10 AND units > 5 THEN 'urgent_restock'
       WHEN orders > 3 THEN 'high_demand_monitor' ELSE 'standard_inventory' END AS rec_type,
  CASE WHEN units = 0 THEN 'low' WHEN stock < 10 AND units > 5 THEN 'high'
       WHEN orders > 3 THEN 'medium' ELSE 'low' END AS priority,
  CASE WHEN units = 0 THEN printf('Promote %s: no sales yet', coalesce(name, product_id))
       WHEN stock < 10 AND units > 5 THEN printf('Restock %s now: %d in stock after %d units sold',
                                                 coalesce(name, product_id), stock, units)
       WHEN orders > 3 THEN printf('Watch %s: %d orders so far', coalesce(name, product_id), orders)
       ELSE printf('Keep %s at the usual stock level', coalesce(name, product_id)) END AS action_text
FROM j
"""


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Products and recommendations per priority (one row)."""
    p = F.col("priority")
    return recommendations.agg(F.count(F.lit(1)).alias("products"), F.count_if(p == "high").alias("high"),
                               F.count_if(p == "medium").alias("medium"), F.count_if(p == "low").alias("low"))


RECOMMENDATION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS products, CAST(count(*) FILTER (WHERE priority = 'high') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE priority = 'medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE priority = 'low') AS BIGINT) AS low
FROM ({INVENTORY_RECOMMENDATIONS_SQL})
"""


def top_recommendations(recommendations: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` recommendations by priority, then score, then product id."""
    prio = F.coalesce(*[F.when(F.col("priority") == k, F.lit(v)) for k, v in PRIORITY_ORDER.items()], F.lit(0))
    ranked = recommendations.withColumn("_prio", prio)
    order = [F.desc("_prio"), F.desc("score"), F.asc("product_id")]
    return top_k_ranked(ranked, order, limit).select("rank", "product_id", "priority", "rec_type", "score")


TOP_RECOMMENDATIONS_SQL = f"""
WITH r AS ({INVENTORY_RECOMMENDATIONS_SQL}),
o AS (SELECT *, CASE priority WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 ELSE 0 END AS p FROM r)
SELECT CAST(row_number() OVER (ORDER BY p DESC, score DESC, product_id) AS INTEGER) AS rank,
       product_id, priority, rec_type, score
FROM o ORDER BY p DESC, score DESC, product_id LIMIT 10
"""

"""Monthly sales trends per product.

Order rows are reduced to one row per (product, month) before the catalog
join; the per-product slope is then a plain grouped aggregate with
``min_by`` / ``max_by`` over months, so no window has to hold a product's
whole history and a best seller costs no more than any other product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.functions import first_match, r1, r2
from attar.operators.sales import with_order_day
from attar.operators.sql_snippets import day_first


def monthly_product_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and order rows per known product and calendar month (first day), valid dates only."""
    # Undated rows are dropped through an aggregate column, so each date is parsed once.
    per = (with_order_day(orders).where(F.col("product_id").isNotNull())
           .groupBy("product_id", F.trunc("order_day", "month").alias("month"))
           .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), F.count(F.lit(1)).alias("orders"),
                F.count("order_day").alias("_dated"))
           .where(F.col("_dated") > 0).drop("_dated"))
    return (per.join(catalog.select("product_id", "name"), "product_id", "inner")
            .select("product_id", "name", "month", "units", "orders"))


MONTHLY_PRODUCT_SALES_SQL = f"""
SELECT o.product_id, c.name, date_trunc('month', o.d)::DATE AS month,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT *, {day_first('order_date')} AS d FROM shop_orders) o
JOIN catalog c ON o.product_id = c.product_id
WHERE o.d IS NOT NULL GROUP BY o.product_id, c.name, date_trunc('month', o.d)
"""


def _month_summary(monthly: DataFrame) -> DataFrame:
    return (monthly.groupBy("product_id", "name")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.min_by("units", "month").alias("first_units"),
                 F.max_by("units", "month").alias("last_units"),
                 F.avg("units").alias("avg_monthly"))
            .where(F.col("months") >= 2)
            .withColumn("slope", (F.col("last_units") - F.col("first_units")) / (F.col("months") - 1)))


def monthly_unit_slope(monthly: DataFrame) -> DataFrame:
    """Per product with two or more months of sales: (last - first month units) / (months - 1)."""
    return _month_summary(monthly).select("product_id", "months", "first_units", "last_units", "slope")


MONTHLY_UNIT_SLOPE_SQL = f"""
WITH m AS ({MONTHLY_PRODUCT_SALES_SQL})
SELECT product_id, CAST(count(*) AS BIGINT) AS months, arg_min(units, month) AS first_units,
       arg_max(units, month) AS last_units,
       (arg_max(units, month) - arg_min(units, month)) / (count(*) - 1) AS slope
FROM m GROUP BY product_id HAVING count(*) >= 2
"""


def product_trends(monthly: DataFrame) -> DataFrame:
    """Five-class trend and trend score per product with two or more months and non-zero mean units."""
    s = _month_summary(monthly).where(F.col("avg_monthly") != 0)
    a, b = F.col("avg_monthly"), F.col("slope")
    q = b / a
    trend = first_match([(b > 0.2 * a, "Rising Strong"), (b > 0.1 * a, "Rising"),
                         (b > -0.1 * a, "Stable"), (b > -0.2 * a, "Declining")], "Declining Strong")
    score = first_match([
        (b > 0.2 * a, F.least(F.lit(100.0), F.lit(70.0) + q * 30)),
        (b > 0.1 * a, F.lit(60.0) + q * 10),
        (b > -0.1 * a, F.lit(50.0)),
        (b > -0.2 * a, F.lit(40.0) + q * 10),
    ], F.greatest(F.lit(10.0), F.lit(30.0) + q * 20))
    return s.select("product_id", "name", trend.alias("trend"), r1(score).alias("score"), r2(b).alias("slope"),
                    r1(a).alias("avg_monthly"), F.col("last_units"), F.col("months"))


PRODUCT_TRENDS_SQL = f"""
WITH m AS ({MONTHLY_PRODUCT_SALES_SQL}),
s AS (SELECT product_id, name, count(*) AS months, arg_min(units, month) AS fu, arg_max(units, month) AS lu,
             avg(units) AS a FROM m GROUP BY product_id, name HAVING count(*) >= 2),
t AS (SELECT *, (lu - fu) / (months - 1) AS b FROM s WHERE a <> 0)
SELECT product_id, name,
  CASE WHEN b > 0.2 * a THEN 'Rising Strong' WHEN b > 0.1 * a THEN 'Rising' WHEN b > -0.1 * a THEN 'Stable'
       WHEN b > -0.2 * a THEN 'Declining' ELSE 'Declining Strong' END AS trend,
  round_even(CASE WHEN b > 0.2 * a THEN least(100.0, 70.0 + b / a * 30) WHEN b > 0.1 * a THEN 60.0 + b / a * 10
       WHEN b > -0.1 * a THEN 50.0 WHEN b > -0.2 * a THEN 40.0 + b / a * 10
       ELSE greatest(10.0, 30.0 + b / a * 20) END * 10.0, 0) / 10.0 AS score,
  round_even(b * 100.0, 0) / 100.0 AS slope, round_even(a * 10.0, 0) / 10.0 AS avg_monthly,
  lu AS last_units, CAST(months AS BIGINT) AS months
FROM t
"""


def trend_summary(trends: DataFrame) -> DataFrame:
    """Products analysed, rising, declining and stable (one row)."""
    t = F.col("trend")
    return trends.agg(F.count(F.lit(1)).alias("analysed"),
                      F.count_if(t.isin("Rising Strong", "Rising")).alias("rising"),
                      F.count_if(t.isin("Declining", "Declining Strong")).alias("declining"),
                      F.count_if(t == "Stable").alias("stable"))


TREND_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS analysed,
       CAST(count(*) FILTER (WHERE trend IN ('Rising Strong', 'Rising')) AS BIGINT) AS rising,
       CAST(count(*) FILTER (WHERE trend IN ('Declining', 'Declining Strong')) AS BIGINT) AS declining,
       CAST(count(*) FILTER (WHERE trend = 'Stable') AS BIGINT) AS stable
FROM ({PRODUCT_TRENDS_SQL})
"""

# Leaderboards: board name, the trend classes on it, and its length.
TREND_BOARDS = [
    ("overall", None, 15),
    ("rising", ("Rising Strong", "Rising"), 5),
    ("declining", ("Declining", "Declining Strong"), 5),
    ("stable", ("Stable",), 3),
]


def trend_leaderboards(trends: DataFrame) -> DataFrame:
    """Trend boards by score (then product id): 15 overall, 5 rising, 5 declining, 3 stable."""
    boards = F.array(*[F.when(F.lit(True) if classes is None else F.col("trend").isin(*classes),
                              F.struct(F.lit(name).alias("board"), F.lit(k).alias("k"))) for name, classes, k in TREND_BOARDS])
    placed = trends.select(F.inline(F.array_compact(boards)), "product_id", "trend", "score")
    rank = F.row_number().over(Window.partitionBy("board").orderBy(F.desc("score"), F.asc("product_id")))
    # A constant bound lets Spark cut each partition to its best rows before the shuffle.
    best = placed.withColumn("rank", rank).where(F.col("rank") <= max(k for *_, k in TREND_BOARDS))
    return best.where(F.col("rank") <= F.col("k")).select("board", "rank", "product_id", "trend", "score")


TREND_LEADERBOARDS_SQL = f"""
WITH t AS ({PRODUCT_TRENDS_SQL}),
b AS (
  SELECT 'overall' AS board, * FROM t
  UNION ALL SELECT 'rising', * FROM t WHERE trend IN ('Rising Strong', 'Rising')
  UNION ALL SELECT 'declining', * FROM t WHERE trend IN ('Declining', 'Declining Strong')
  UNION ALL SELECT 'stable', * FROM t WHERE trend = 'Stable'),
r AS (SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY score DESC, product_id) AS INTEGER) AS rank,
             product_id, trend, score FROM b)
SELECT * FROM r WHERE rank <= CASE board WHEN 'overall' THEN 15 WHEN 'stable' THEN 3 ELSE 5 END
"""

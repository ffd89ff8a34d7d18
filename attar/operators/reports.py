"""Sales-report and dashboard views over the joined sales.

The report rows are order rows whose product and customer both exist. The
dimensions are joined first, and the rows then aggregated by the report's own
key (name, city, mode or month), so the shuffle after the joins carries a few
partial rows per key. Top-k lists use ``orderBy().limit()`` (a bounded top-k per
partition, then one merge), so no task ever holds more than ``k`` candidates
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.operators.common import top_k_ranked
from attar.operators.sales import with_order_day
from attar.operators.sql_snippets import day_first


def joined_sales(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order rows whose product and customer exist, with the product's name and the customer's city.

    No join hints: Spark broadcasts a small dimension, and adaptive execution
    splits the partitions of hot keys where it is too large for that.
    """
    return (orders.join(catalog.select("product_id", "name"), "product_id")
            .join(shoppers.select("customer_id", "city"), "customer_id"))


def units_by_name(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    return (joined_sales(orders, catalog, shoppers).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def _with_share(by_mode: DataFrame) -> DataFrame:
    # One row per distinct mode, so the share's total is a window over a handful of rows.
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return by_mode.select("shipping_mode", "orders", (F.col("orders") * 100.0 / total).alias("share"))


def top_products(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most units sold (names shared by products merge)."""
    by_name = units_by_name(orders, catalog, shoppers)
    return top_k_ranked(by_name, [F.desc_nulls_last("units"), F.asc("name")], k).select("rank", "name", "units")


_UNITS_BY_NAME_SQL = """
SELECT c.name, CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units
FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id
JOIN shoppers s ON o.customer_id = s.customer_id
WHERE c.name IS NOT NULL GROUP BY c.name
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, name) AS INTEGER) AS rank, name, units
FROM ({_UNITS_BY_NAME_SQL}) ORDER BY units DESC NULLS LAST, name LIMIT 10
"""


def bottom_products(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the fewest units sold; unsold products are absent."""
    by_name = units_by_name(orders, catalog, shoppers)
    return top_k_ranked(by_name, [F.asc_nulls_last("units"), F.asc("name")], k).select("rank", "name", "units")


BOTTOM_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units ASC NULLS LAST, name) AS INTEGER) AS rank, name, units
FROM ({_UNITS_BY_NAME_SQL}) ORDER BY units ASC NULLS LAST, name LIMIT 5
"""


def top_cities(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customer cities (as stored) with the most units bought."""
    by_city = (joined_sales(orders, catalog, shoppers).where(F.col("city").isNotNull())
               .groupBy("city").agg(F.sum("quantity").alias("units")))
    return top_k_ranked(by_city, [F.desc_nulls_last("units"), F.asc("city")], k).select("rank", "city", "units")


TOP_CITIES_SQL = """
WITH u AS (SELECT s.city, CAST(sum(o.quantity) AS BIGINT) AS units
           FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id
           JOIN shoppers s ON o.customer_id = s.customer_id
           WHERE s.city IS NOT NULL GROUP BY s.city)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, city) AS INTEGER) AS rank, city, units
FROM u ORDER BY units DESC NULLS LAST, city LIMIT 5
"""


def recent_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest order rows with a valid date (ties by order id)."""
    dated = (with_order_day(orders).where(F.col("order_day").isNotNull())
             .select("order_id", F.col("order_day").alias("order_date"), "customer_id", "product_id",
                     "quantity", "order_status"))
    order = [F.desc("order_date"), F.asc("order_id")]
    return top_k_ranked(dated, order, k).select("rank", "order_id", "order_date", "customer_id", "product_id",
                                           "quantity", "order_status")


RECENT_ORDERS_SQL = f"""
WITH d AS (SELECT order_id, {day_first('order_date')} AS order_date, customer_id, product_id, quantity,
                  order_status FROM shop_orders)
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_id) AS INTEGER) AS rank, *
FROM d WHERE order_date IS NOT NULL ORDER BY order_date DESC, order_id LIMIT 5
"""


def shipping_mode_distribution(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Joined-sales order rows per shipping mode, with each mode's percent share."""
    moded = joined_sales(orders, catalog, shoppers).where(F.col("shipping_mode").isNotNull())
    return _with_share(moded.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("orders")))


SHIPPING_MODE_DISTRIBUTION_SQL = """
WITH m AS (SELECT o.shipping_mode, CAST(count(*) AS BIGINT) AS orders
           FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id
           JOIN shoppers s ON o.customer_id = s.customer_id
           WHERE o.shipping_mode IS NOT NULL GROUP BY 1)
SELECT shipping_mode, orders, orders * 100.0 / sum(orders) OVER () AS share FROM m
"""


def monthly_order_counts(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Joined-sales order rows per calendar month (first day); those without a valid date are under a NULL month."""
    return (joined_sales(with_order_day(orders), catalog, shoppers)
            .groupBy(F.trunc("order_day", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders")))


MONTHLY_ORDER_TREND_SQL = f"""
SELECT date_trunc('month', d)::DATE AS month, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT o.*, {day_first('o.order_date')} AS d
      FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id
      JOIN shoppers s ON o.customer_id = s.customer_id)
WHERE d IS NOT NULL GROUP BY 1
"""


def undated_orders(counts: DataFrame) -> DataFrame:
    """One row: the order rows that :func:`monthly_order_counts` found without a valid date."""
    undated = F.sum(F.when(F.col("month").isNull(), F.col("orders")))
    return counts.agg(F.coalesce(undated, F.lit(0)).alias("dropped_rows"))


REPORT_KEYS = ["name", "city", "shipping_mode", "month"]


def report_totals(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order rows and units per product name, per city, per shipping mode and per month, in one pass.

    ``key`` names the column that a row is grouped by; the others are NULL. The
    table has a row per distinct value of each key, however many orders there are.
    """
    rows = (joined_sales(with_order_day(orders), catalog, shoppers)
            .select("name", "city", "shipping_mode", F.trunc("order_day", "month").alias("month"), "quantity"))
    key = F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in REPORT_KEYS])
    return (rows.groupingSets([[c] for c in REPORT_KEYS], *REPORT_KEYS)
            .agg(key.alias("key"), F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")))


def sales_report(totals: DataFrame) -> DataFrame:
    """The sales report page as one long table of (section, rank, label, value, share).

    Every section reads ``totals``, see :func:`report_totals`; materialise it first.
    """
    def section(df: DataFrame, name: str, label: str, value: str, share=None) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col("rank").cast("int").alias("rank"),
                         F.col(label).cast("string").alias("label"), F.col(value).cast("long").alias("value"),
                         (share if share is not None else F.lit(None)).cast("double").alias("share"))

    def per(key: str) -> DataFrame:
        return totals.where((F.col("key") == key) & F.col(key).isNotNull()).select(key, "orders", "units")

    names = per("name").withColumn("units", F.coalesce("units", F.lit(0)))
    top = top_k_ranked(names, [F.desc("units"), F.asc("name")], 10)
    bottom = top_k_ranked(names, [F.asc("units"), F.asc("name")], 5)
    cities = top_k_ranked(per("city"), [F.desc_nulls_last("units"), F.asc("city")], 5)
    modes = _with_share(per("shipping_mode")).withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("orders"), F.asc("shipping_mode"))))
    months = (per("month").withColumn("rank", F.row_number().over(Window.orderBy("month")))
              .withColumn("label", F.date_format("month", "yyyy-MM")))
    return (section(top, "top_products", "name", "units")
            .unionByName(section(bottom, "bottom_products", "name", "units"))
            .unionByName(section(cities, "top_cities", "city", "units"))
            .unionByName(section(modes, "shipping_modes", "shipping_mode", "orders", F.col("share")))
            .unionByName(section(months, "monthly_orders", "label", "orders")))


SALES_REPORT_SQL = f"""
SELECT 'top_products' AS section, rank, name AS label, units AS value, CAST(NULL AS DOUBLE) AS share FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'bottom_products', rank, name, units, NULL FROM ({BOTTOM_PRODUCTS_SQL})
UNION ALL SELECT 'top_cities', rank, city, units, NULL FROM ({TOP_CITIES_SQL})
UNION ALL SELECT 'shipping_modes', CAST(row_number() OVER (ORDER BY orders DESC, shipping_mode) AS INTEGER),
                 shipping_mode, orders, share FROM ({SHIPPING_MODE_DISTRIBUTION_SQL})
UNION ALL SELECT 'monthly_orders', CAST(row_number() OVER (ORDER BY month) AS INTEGER),
                 strftime(month, '%Y-%m'), orders, NULL FROM ({MONTHLY_ORDER_TREND_SQL})
"""


def star_integrity_report(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Data-quality checks over every order row: one row per check with its count and share.

    One pass with left joins to the dimension keys makes all checks of single
    rows. Only the repeated-row check groups the rows by all their columns.
    """
    known = [dim.select(key).distinct().withColumn(f"_{key}", F.lit(True))
             for key, dim in (("product_id", catalog), ("customer_id", shoppers))]
    product, customer, quantity = F.col("product_id"), F.col("customer_id"), F.col("quantity")
    checks = {
        "invalid_date": F.col("order_day").isNull(),
        "null_product": product.isNull(),
        "unknown_product": product.isNotNull() & F.col("_product_id").isNull(),
        "null_customer": customer.isNull(),
        "unknown_customer": customer.isNotNull() & F.col("_customer_id").isNull(),
        "null_quantity": quantity.isNull(),
        "nonpositive_quantity": quantity <= 0}
    single = (with_order_day(orders).join(known[0], "product_id", "left").join(known[1], "customer_id", "left")
              .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in checks.items()]))
    # Hardly any row repeats, so rows meet before they are grouped: a task then holds a partition of them, not all it has read.
    copies = orders.repartition(*orders.columns).groupBy(*orders.columns).agg((F.count(F.lit(1)) - 1).alias("more"))
    repeated = copies.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("repeated_row"))
    long = single.crossJoin(repeated).select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("rows_failing")) for c in [*checks, "repeated_row"]])).alias("c"))
    return long.select(F.col("c.check").alias("check"), F.col("c.rows_failing").alias("rows_failing"),
                       F.try_divide(F.col("c.rows_failing"), F.col("rows").cast("double")).alias("share"))


STAR_INTEGRITY_REPORT_SQL = f"""
WITH o AS (SELECT *, {day_first('order_date')} AS d FROM shop_orders),
a AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE d IS NULL) AS invalid_date,
        count(*) FILTER (WHERE product_id IS NULL) AS null_product,
        count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog)) AS unknown_product,
        count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
        count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS unknown_customer,
        count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
        count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_row
      FROM o)
SELECT c AS "check", CAST(v AS BIGINT) AS rows_failing, v / n AS share
FROM a UNPIVOT (v FOR c IN (invalid_date, null_product, unknown_product, null_customer, unknown_customer,
                            null_quantity, nonpositive_quantity, repeated_row))
"""

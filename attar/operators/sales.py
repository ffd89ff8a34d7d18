"""Order rows joined to the catalog and customers, and per-product sales.

Dimension joins are plain equi-joins: Spark broadcasts the catalog or the
customer table when its measured size is under the broadcast threshold and
otherwise sort-merge joins, with adaptive execution splitting the partitions
of hot keys (the walk-in customer, the best seller). Where only totals are
needed, order rows are aggregated per key first, so the join sees one row
per product instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.functions import day_first_date, money_sum
from attar.operators.sql_snippets import day_first, money

ORDER_DATE = "order_date"


def with_order_day(orders: DataFrame, name: str = "order_day") -> DataFrame:
    """Adds the parsed day-first order date (NULL when the text is not a valid date)."""
    return orders.withColumn(name, day_first_date(ORDER_DATE))


def priced_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order row with its catalog unit price and line revenue (NULL for unknown products)."""
    prices = catalog.select("product_id", "unit_price")
    return (orders.join(prices, "product_id", "left")
            .select("order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("revenue")))


PRICED_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.product_id, o.quantity, c.unit_price,
       o.quantity * c.unit_price AS revenue
FROM shop_orders o LEFT JOIN catalog c ON o.product_id = c.product_id
"""


def matched_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order rows of known products, with the product's name, type, price and stock."""
    products = catalog.select("product_id", "name", "type", "unit_price", "stock")
    return (orders.join(products, "product_id", "inner")
            .select("order_id", "order_date", "customer_id", "product_id", "quantity",
                    "name", "type", "unit_price", "stock"))


MATCHED_SALES_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.product_id, o.quantity,
       c.name, c.type, c.unit_price, c.stock
FROM shop_orders o JOIN catalog c ON o.product_id = c.product_id
"""


def order_details(orders: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The order listing: every order row with customer and product names (NULL when unknown)."""
    names_c = shoppers.select("customer_id", F.col("name").alias("customer_name"))
    names_p = catalog.select("product_id", F.col("name").alias("product_name"))
    return (orders.join(names_c, "customer_id", "left").join(names_p, "product_id", "left")
            .select("order_id", "order_date", "order_type", "payment_method", "shipping_mode",
                    "order_status", "customer_id", "customer_name", "product_id", "product_name",
                    "quantity"))


ORDER_DETAILS_SQL = """
SELECT o.order_id, o.order_date, o.order_type, o.payment_method, o.shipping_mode, o.order_status,
       o.customer_id, s.name AS customer_name, o.product_id, c.name AS product_name, o.quantity
FROM shop_orders o
LEFT JOIN shoppers s ON o.customer_id = s.customer_id
LEFT JOIN catalog c ON o.product_id = c.product_id
"""


def sales_star(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order rows whose product and customer both exist, with product and customer attributes."""
    products = catalog.select("product_id", F.col("name").alias("product_name"), "type", "unit_price")
    places = shoppers.select("customer_id", "city", "region")
    return (orders.join(products, "product_id", "inner").join(places, "customer_id", "inner")
            .select("order_id", "order_date", "shipping_mode", "customer_id", "product_id", "quantity",
                    "product_name", "type", "unit_price", "city", "region"))


SALES_STAR_SQL = """
SELECT o.order_id, o.order_date, o.shipping_mode, o.customer_id, o.product_id, o.quantity,
       c.name AS product_name, c.type, c.unit_price, s.city, s.region
FROM shop_orders o
JOIN catalog c ON o.product_id = c.product_id
JOIN shoppers s ON o.customer_id = s.customer_id
"""


def product_totals(orders: DataFrame) -> DataFrame:
    """Per product key (NULL key included): order rows and summed units.

    A partial (map-side) aggregate, so a product holding a third of all rows
    costs one row per map task in the shuffle.
    """
    return orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("quantity").alias("units"))


def catalog_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog product with all-time units, order rows and revenue; zeros when unsold."""
    totals = product_totals(orders.where(F.col("product_id").isNotNull()))
    return (catalog.select("product_id", "unit_price").join(totals, "product_id", "left")
            .select("product_id",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    (F.coalesce("units", F.lit(0)) * F.coalesce("unit_price", F.lit(0.0))).alias("revenue")))


CATALOG_SALES_SQL = """
WITH t AS (SELECT product_id, count(*) AS orders, sum(quantity) AS units
           FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT c.product_id, CAST(coalesce(t.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(t.units, 0) AS BIGINT) AS units,
       coalesce(t.units, 0) * coalesce(c.unit_price, 0.0) AS revenue
FROM catalog c LEFT JOIN t ON c.product_id = t.product_id
"""


def newest_valid_day(dated: DataFrame, day_col: str = "order_day") -> DataFrame:
    """One row holding the latest valid order date (``newest``)."""
    return dated.agg(F.max(day_col).alias("newest"))


def recent_sales(orders: DataFrame, days: int = 30) -> DataFrame:
    """Order rows dated on or after the newest valid date minus ``days`` days."""
    dated = with_order_day(orders).where(F.col("order_day").isNotNull())
    newest = F.broadcast(newest_valid_day(dated))  # one row
    return (dated.crossJoin(newest)
            .where(F.col("order_day") >= F.date_sub("newest", days))
            .select("order_id", F.col("order_day").alias("order_date"), "order_type", "customer_id",
                    "product_id", "quantity"))


RECENT_SALES_SQL = f"""
WITH d AS (SELECT *, {day_first('order_date')} AS order_day FROM shop_orders),
     n AS (SELECT max(order_day) AS newest FROM d)
SELECT order_id, order_day AS order_date, order_type, customer_id, product_id, quantity
FROM d, n WHERE order_day IS NOT NULL AND order_day >= newest - INTERVAL 30 DAY
"""


def low_stock_products(catalog: DataFrame, threshold: int = 10) -> DataFrame:
    """Products with stock on hand below ``threshold`` (negative included, NULL excluded)."""
    return (catalog.where(F.col("stock") < threshold)
            .select("product_id", "name", "type", "unit_price", "stock"))


LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name, type, unit_price, stock FROM catalog WHERE stock < 10
"""


def product_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog details for each requested product key, with a ``found`` flag."""
    details = catalog.select("product_id", "name", "type", "unit_price", "stock",
                             F.lit(True).alias("_found"))
    return (requests.select("request_id", "product_id").join(details, "product_id", "left")
            .select("request_id", "product_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "name", "type", "unit_price", "stock"))


PRODUCT_LOOKUP_SQL = """
SELECT r.request_id, r.product_id, c.product_id IS NOT NULL AS found,
       c.name, c.type, c.unit_price, c.stock
FROM price_requests r LEFT JOIN catalog c ON r.product_id = c.product_id
"""


def customer_purchases(orders: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per customer row: orders, units, revenue, and first and last valid order date; zeros for those who never ordered."""
    priced = with_order_day(orders).join(catalog.select("product_id", "unit_price"), "product_id", "left")
    bought = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.min("order_day").alias("first_order"), F.max("order_day").alias("last_order"))
    return (shoppers.select("customer_id").join(bought, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("units", F.lit(0)).alias("units"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "first_order", "last_order"))


CUSTOMER_PURCHASES_SQL = f"""
WITH o AS (SELECT o.*, {day_first('order_date')} AS day, c.unit_price FROM shop_orders o LEFT JOIN catalog c USING (product_id)),
b AS (SELECT customer_id, count(*) AS orders, sum(quantity) AS units, {money('quantity * unit_price')} AS revenue,
             min(day) AS first_order, max(day) AS last_order FROM o GROUP BY customer_id)
SELECT s.customer_id, CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(revenue, 0.0) AS revenue, first_order, last_order
FROM shoppers s LEFT JOIN b ON s.customer_id = b.customer_id
"""

FACT_TEXTS = ["order_type", "payment_method", "shipping_mode", "order_status"]


def dated_and_undated(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order rows with their day-first date parsed, and the rows as stored whose date is no valid day."""
    rows = with_order_day(orders)
    return (rows.where("order_day is not null").withColumn(ORDER_DATE, F.col("order_day")).drop("order_day"),
            rows.where("order_day is null").drop("order_day"))


def sales_fact(dated: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each different order row, with unified spellings, the catalog price and the revenue.

    Type, payment, shipping and status lose outer spaces and capitals. Rows that are
    then equal in every column are one sale sent more than once.
    """
    unified = {c: F.lower(F.trim(c)) for c in FACT_TEXTS}
    columns = ["order_id", ORDER_DATE, *FACT_TEXTS, "customer_id", "product_id", "quantity"]
    return (dated.withColumns(unified).select(*columns).distinct()
            .join(catalog.select("product_id", "unit_price"), "product_id", "left")
            .select(*columns, "unit_price", (F.col("quantity") * F.col("unit_price")).alias("revenue")))


SALES_FACT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {day_first('order_date')} AS order_date, {', '.join(f"lower(trim({c}, ' ')) AS {c}" for c in FACT_TEXTS)},
                  customer_id, product_id, quantity FROM shop_orders)
SELECT o.*, unit_price, quantity * unit_price AS revenue
FROM o LEFT JOIN catalog c ON o.product_id = c.product_id WHERE order_date IS NOT NULL
"""

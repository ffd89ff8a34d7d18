"""The shop's tables: declared schemas and loaders.

Each table is read from ``<root>/<name>.parquet`` and conformed once to its
declared schema (names and types), so later operators can trust both. Only
the columns a query uses are read: the projection reaches the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Product catalog; stock is units on hand.
    "catalog": _schema(("product_id", S), ("name", S), ("brand", S), ("size", S),
                       ("unit_price", D), ("type", S), ("stock", L)),
    # Customers.
    "shoppers": _schema(("customer_id", S), ("name", S), ("country", S), ("region", S), ("city", S)),
    # One product per order row; order_date is day-first text; quantity is units sold.
    "shop_orders": _schema(("order_id", S), ("order_date", S), ("order_type", S), ("payment_method", S),
                           ("shipping_mode", S), ("order_status", S), ("customer_id", S),
                           ("product_id", S), ("quantity", L)),
    # Wide sales ledger: one row per order with three product families.
    "ledger": _schema(("order_id", S), ("order_date", TS), ("order_type", S), ("total_price", D),
                      ("total_quantity", D), ("oil_quantity", D), ("oil_size", S), ("oil_price", D),
                      ("splash_quantity", D), ("splash_price", D), ("boxed_quantity", D),
                      ("boxed_price", D), ("payment_method", S), ("shipping_method", S),
                      ("shipping_cost", D), ("received_at", TS)),
    # Raw lines of CSV uploads.
    "csv_lines": _schema(("line_id", L), ("upload_id", L), ("file_kind", S), ("line_no", I), ("line", S)),
    # Edit batches; a null field means "not supplied".
    "product_changes": _schema(("change_id", L), ("batch_id", L), ("seq", L), ("op", S), ("product_id", S),
                               ("name", S), ("brand", S), ("size", S), ("unit_price", D), ("type", S),
                               ("stock", L)),
    "shopper_changes": _schema(("change_id", L), ("batch_id", L), ("seq", L), ("op", S), ("customer_id", S),
                               ("name", S), ("country", S), ("region", S), ("city", S)),
    # Quote requests.
    "price_requests": _schema(("request_id", L), ("requested_at", TS), ("product_id", S), ("product_type", S),
                              ("segment", S), ("quantity", L), ("order_type", S), ("payment_method", S),
                              ("shipping_method", S)),
    # Profit scenarios.
    "profit_targets": _schema(("scenario_id", L), ("target_profit", D), ("fixed_costs", D),
                              ("growth_factor", D), ("label", S)),
}

LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger"].fields]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, cast to the declared types, in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; fails loudly when the file or a declared column is missing."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class ShopTables:
    """Lazy access to the shop's tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

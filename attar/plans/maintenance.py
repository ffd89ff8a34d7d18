"""Edit jobs for the catalog and the customer table.

Each job writes the new table as a snapshot in a new folder under the output
root (the input table is never overwritten) and returns the per-change
statuses, or the new table where that is the main result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from attar.operators import maintenance as mt
from attar.session import new_run_dir, state_dir
from attar.sources.sinks import write_table
from attar.sources.snapshots import all_statuses, apply_batches
from attar.sources.tables import ShopTables


def _edit(spark: SparkSession, root: str, table_name: str, changes_name: str, spec: mt.TableSpec, fn,
          job: str, main: str) -> DataFrame:
    t = ShopTables(spark, root)
    new_table, statuses = fn(getattr(t, table_name), getattr(t, changes_name), spec)
    out = new_run_dir(spark, job)
    table_path = write_table(new_table, os.path.join(out, table_name))
    status_path = write_table(statuses, os.path.join(out, "statuses"))
    return spark.read.parquet(table_path if main == "table" else status_path)


def insert_products(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "catalog", "product_changes", mt.PRODUCTS, mt.insert_rows, "insert_products", "statuses")


def insert_customers(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "shoppers", "shopper_changes", mt.CUSTOMERS, mt.insert_rows, "insert_customers",
                 "statuses")


def update_products(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "catalog", "product_changes", mt.PRODUCTS, mt.update_rows, "update_products", "table")


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "shoppers", "shopper_changes", mt.CUSTOMERS, mt.update_rows, "update_customers",
                 "table")


def delete_products(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "catalog", "product_changes", mt.PRODUCTS, mt.delete_rows, "delete_products", "statuses")


def delete_customers(spark: SparkSession, root: str) -> DataFrame:
    return _edit(spark, root, "shoppers", "shopper_changes", mt.CUSTOMERS, mt.delete_rows, "delete_customers",
                 "statuses")


def _refuse_duplicate_keys(key: str):
    def check(table: DataFrame) -> None:
        if not mt.duplicate_keys(table, key).isEmpty():
            raise ValueError(f"the change batches would leave duplicate {key} values; nothing was committed")
    return check


def apply_table_changes(spark: SparkSession, table: DataFrame, changes: DataFrame, spec: mt.TableSpec,
                        folder: str) -> DataFrame:
    """Apply all uncommitted change batches to the table kept under ``folder``; return their statuses."""
    return apply_batches(spark, table, changes, folder,
                         lambda base, pending: mt.apply_changes(base, pending, spec),
                         _refuse_duplicate_keys(spec.key))


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bring the kept catalog up to date with the change batches; the status of every change, earlier runs' too."""
    t, folder = ShopTables(spark, root), state_dir(spark, "catalog_changes", root)
    applied = apply_table_changes(spark, t.catalog, t.product_changes, mt.PRODUCTS, folder)
    return all_statuses(spark, folder, applied)


def apply_shopper_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bring the kept customer table up to date with the change batches; the status of every change, earlier runs' too."""
    t, folder = ShopTables(spark, root), state_dir(spark, "customer_changes", root)
    applied = apply_table_changes(spark, t.shoppers, t.shopper_changes, mt.CUSTOMERS, folder)
    return all_statuses(spark, folder, applied)

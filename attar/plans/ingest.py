"""Ingestion and export jobs: CSV uploads in, CSV snapshots and JSON records out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.operators import demand, kpis, ledger as L, reports, sales
from attar.session import checkpoint_root, new_run_dir
from attar.sources import csv_uploads as cu
from attar.sources.csv_files import LEDGER_HEADERS, read_ledger_csv, write_ledger_csv
from attar.sources.sinks import read_csv_snapshot, write_csv_snapshot, write_json_records, write_table
from attar.sources.tables import SCHEMAS, ShopTables


def _write_ingested(spark: SparkSession, table: DataFrame, quarantine: DataFrame, job: str) -> DataFrame:
    out = new_run_dir(spark, job)
    write_table(quarantine, os.path.join(out, "quarantine"))
    return spark.read.parquet(write_table(table, os.path.join(out, "table")))


def _refuse_bad_headers(lines: DataFrame) -> None:
    headers, _, _ = cu.parse_uploads(lines, cu.ORDER_UPLOADS)
    bad = cu.missing_required(headers, cu.ORDER_UPLOADS).limit(5).collect()
    if bad:
        raise ValueError(f"order uploads lack required columns: {[(r.upload_id, r.missing) for r in bad]}")


def ingest_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse order uploads, refuse uploads lacking a required column, write orders and quarantine."""
    lines = ShopTables(spark, root).csv_lines
    _refuse_bad_headers(lines)
    orders, quarantine = cu.ingest_orders(lines)
    return _write_ingested(spark, orders, quarantine, "orders_upload")


def ingest_products_csv(spark: SparkSession, root: str) -> DataFrame:
    products, quarantine = cu.ingest_products(ShopTables(spark, root).csv_lines)
    return _write_ingested(spark, products, quarantine, "products_upload")


def ingest_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    customers, quarantine = cu.ingest_customers(ShopTables(spark, root).csv_lines)
    return _write_ingested(spark, customers, quarantine, "customers_upload")


def load_shop_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load a drop of customer, product and order files together, and report on each upload.

    An orders upload without a required column stops the job before anything is
    written. Lines set aside are written with their upload and line number.
    """
    lines = ShopTables(spark, root).csv_lines
    _refuse_bad_headers(lines)
    out, loaded, quarantine = new_run_dir(spark, "shop_uploads"), {}, os.path.join("quarantine", "file_kind=")
    for kind, ingest in (("customers", cu.ingest_customers), ("products", cu.ingest_products), ("orders", cu.ingest_orders)):
        table, refused = ingest(lines)
        write_table(refused, os.path.join(out, quarantine + kind))
        loaded[kind] = spark.read.parquet(write_table(table, os.path.join(out, kind)))
    return cu.upload_report(lines, spark.read.parquet(os.path.join(out, "quarantine")), loaded["orders"], loaded["customers"], loaded["products"])


def ingest_ledger_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as the shop's wide CSV file, and load that file into a typed table."""
    out = new_run_dir(spark, "ledger_csv")
    write_ledger_csv(ShopTables(spark, root).ledger, os.path.join(out, "file"))
    rows = read_ledger_csv(spark, os.path.join(out, "file")).drop("received_at")  # the file has no arrival time
    return spark.read.parquet(write_table(rows, os.path.join(out, "table")))


LEDGER_CSV_SQL = f"""
SELECT {', '.join(f"nullif({c}, '') AS {c}" if SCHEMAS['ledger'][c].dataType.typeName() == 'string' else c for c in LEDGER_HEADERS.values())}
FROM ledger
"""


def export_csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write catalog, customers and orders as headed CSV under a new snapshot folder; count what was written."""
    t = ShopTables(spark, root)
    tables = {"catalog": t.catalog, "shoppers": t.shoppers, "shop_orders": t.shop_orders}
    paths = write_csv_snapshot(tables, new_run_dir(spark, "csv_snapshot"))
    counts = None
    for name, path in paths.items():
        back = read_csv_snapshot(spark, path, SCHEMAS[name])
        one = back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def export_results_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard's tables and analysis results as JSON records; list what was written."""
    t = ShopTables(spark, root)
    orders, catalog, shoppers, ledger = t.shop_orders, t.catalog, t.shoppers, t.ledger
    out = new_run_dir(spark, "json_export")
    checkpoint_root(spark)
    forecast = spark.read.parquet(write_table(demand.product_demand_forecast(orders, catalog), os.path.join(out, "forecast_table")))
    totals = reports.report_totals(orders, catalog, shoppers).checkpoint()
    results = {
        "catalog": catalog, "shoppers": shoppers,
        "order_details": sales.order_details(orders, shoppers, catalog),
        "business_metrics": kpis.business_metrics(orders, catalog),
        "ledger_metrics": L.ledger_metrics(ledger),
        "sales_report": reports.sales_report(totals),
        "product_demand_forecast": forecast,
        "demand_summary": demand.demand_summary(forecast),
        "profit_forecast_30d": L.profit_forecast_30d(ledger),
    }
    paths = write_json_records(results, os.path.join(out, "records"))
    counts = None
    for name, path in paths.items():
        one = spark.read.text(path).agg(F.lit(name).alias("name"), F.lit(path).alias("path"),
                                        F.count(F.lit(1)).alias("records"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def product_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every product once, write the forecast, top-20 and per-type tables, return the summary."""
    t = ShopTables(spark, root)
    out = new_run_dir(spark, "product_forecast")
    forecast = spark.read.parquet(write_table(demand.product_demand_forecast(t.shop_orders, t.catalog),
                                              os.path.join(out, "forecast")))
    write_table(demand.top_demand_products(forecast), os.path.join(out, "top_demand_products"))
    write_table(demand.category_demand(forecast), os.path.join(out, "category_demand"))
    summary = demand.demand_summary(forecast)
    return summary.where(F.col("products") > 0)


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard headline row; recent orders and low-stock products are written beside it."""
    t = ShopTables(spark, root)
    out = new_run_dir(spark, "dashboard")
    write_table(reports.recent_orders(t.shop_orders), os.path.join(out, "recent_orders"))
    write_table(sales.low_stock_products(t.catalog), os.path.join(out, "low_stock_products"))
    overview = kpis.inventory_overview(t.catalog, t.shop_orders)
    hints = kpis.dashboard_insights(kpis.business_metrics(t.shop_orders, t.catalog))
    return overview.crossJoin(hints)


EXPORT_CSV_SNAPSHOT_SQL = """
SELECT 'catalog' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM catalog
UNION ALL SELECT 'shoppers', CAST(count(*) AS BIGINT) FROM shoppers
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
"""

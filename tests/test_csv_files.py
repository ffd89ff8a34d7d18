"""Headed CSV files read back into the table schemas, whatever their header spelling."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from attar.sources import csv_files as cf
from attar.sources.sinks import write_csv_snapshot
from attar.sources.tables import SCHEMAS, ShopTables
from tests.conftest import data_dir


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="attar-files-"), "out")


def test_tables_round_trip_through_messy_headers(spark):
    t = ShopTables(spark, data_dir("odd"))
    # Header spellings as they turn up in the shop's files: spaces, capitals, aliases.
    catalog = t.catalog.toDF("Product ID", " product name", "Brand", "size ", "Unit Price ", "type", "Quantity")
    shoppers = t.shoppers.toDF("customer id", "Name ", "COUNTRY", "Region ", "city")
    orders = t.shop_orders.toDF("Order ID ", "Date", "order type", "Payment Method", "Shipping Mode ",
                                "order status", "customer id", "product id", "Quantity")
    paths = write_csv_snapshot({"catalog": catalog, "shoppers": shoppers, "shop_orders": orders}, _folder())
    for got, want in [(cf.read_products_csv(spark, paths["catalog"]), t.catalog),
                      (cf.read_customers_csv(spark, paths["shoppers"]), t.shoppers),
                      (cf.read_orders_csv(spark, paths["shop_orders"]), t.shop_orders)]:
        assert got.schema == want.schema
        # Empty strings read back as NULL: an empty field is a missing value in a shop file.
        norm = want.select([F.nullif(F.col(c), F.lit("")).alias(c) if dict(want.dtypes)[c] == "string" else F.col(c)
                            for c in want.columns])
        assert got.exceptAll(norm).isEmpty() and norm.exceptAll(got).isEmpty()


def test_missing_columns_take_defaults(spark):
    t = ShopTables(spark, data_dir("sf0.001"))
    short = t.catalog.select(F.col("product_id").alias("product id"), F.col("brand"))
    path = write_csv_snapshot({"catalog": short}, _folder())["catalog"]
    row = cf.read_products_csv(spark, path).first()
    assert (row.name, row.unit_price, row.type, row.stock, row.size) == ("Unknown", 0.0, "unknown", 0, None)


def test_ledger_file(spark):
    ledger = ShopTables(spark, data_dir("sf0.001")).ledger
    renamed = ledger.select(*[F.col(c).alias(h) for h, c in cf.LEDGER_HEADERS.items()])
    path = write_csv_snapshot({"ledger": renamed}, _folder())["ledger"]
    got = cf.read_ledger_csv(spark, path)
    want = ledger.withColumn("received_at", F.col("order_date"))
    assert got.schema == ledger.schema
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_ledger_file_keeps_every_character_and_time(spark):
    # Made-up values that a careless reader would split, trim, shift or drop.
    texts = ["two\nlines", "windows\r\nlines", ' "quoted", with comma ', "back\\slash\\", "  spaces  ", '"', ",", "été", None, ""]
    times = [dt.datetime(2025, 3, 30, 2, 30, 5, 123456), dt.datetime(2025, 10, 26, 2, 30), None]
    rows = [(f"N{i}", times[i % 3], t, 1.1e10 if i else None, 0.1, 2.0, t, 5.0, None, None, 0.0, -1.5, t, t, 25.0, dt.datetime(2025, 1, 1))
            for i, t in enumerate(texts)]
    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    path, zone = _folder(), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where 02:30 on the first date does not exist
    try:
        cf.write_ledger_csv(ledger, path, rows_per_file=3)
        got = {r.order_id: tuple(r)[:-1] for r in cf.read_ledger_csv(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {r[0]: tuple(v if v != "" else None for v in r[:-1]) for r in rows}


def test_ledger_columns_are_found_by_name_in_any_order(spark):
    path = _folder()
    os.makedirs(path)
    with open(os.path.join(path, "ledger.csv"), "w") as file:
        file.write(' Shipping Cost ,Order Date,Total Price , Order ID,Colour\n25,3/4/2025 9:05,x,A1,red\n,2025-04-03,1.50,A2,\n3,31/2/2025,,A3,\n')
    got = [(r.order_id, r.order_date, r.total_price, r.shipping_cost, r.oil_size) for r in cf.read_ledger_csv(spark, path).orderBy("order_id").collect()]
    assert got == [("A1", dt.datetime(2025, 4, 3, 9, 5), None, 25.0, None), ("A2", dt.datetime(2025, 4, 3), 1.5, None, None), ("A3", None, None, 3.0, None)]

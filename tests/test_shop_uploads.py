"""A drop of upload files, made up for the tests, loaded together and reported upload by upload."""

from __future__ import annotations

import os

import pytest

from attar.plans import ingest, shop
from attar.session import OUTPUT_DIR_CONF
from attar.sources.tables import SCHEMAS

ORDER_HEADER = "Order ID,Date,order type,payment method,shipping mode,order status,customer id,product id,quantity"
UPLOADS = {
    (1, "customers"): ["customer id,name,country,region,city", "C1,Ann,X,R,T", "", "C2,Bo,X,R", ",Nobody,X,R,T"],
    (2, "products"): ["product id,name,brand,size,price,type,stock", "P1,Rose,B,5,10,Oil,4", "P2,\"Oud, old\",B,5,,Oil,4", "   "],
    (3, "products"): ["product id,name,brand,size,price,type,stock", "P1,Rose,B,5,12.5,Oil,4"],
    (4, "orders"): [ORDER_HEADER, "O1,1/7/2025,Retail,Cash,Delivery,Done,C1,P1,2", "O1,1/7/2025,Retail,Cash,Delivery,Done,C1,P1,2",
                    "O2,1/7/2025,Retail,Cash,Delivery,Done,c1,P9,3", "O3,bad,Retail,Cash,Delivery,Done,,P2,1", "O4,too,short", ""],
    (5, "orders"): [ORDER_HEADER],
}


def _write(spark, root, uploads):
    rows, line_id = [], 0
    for (upload, kind), lines in uploads.items():
        for number, line in enumerate(lines):
            rows.append((line_id := line_id + 1, upload, kind, number, line))
    spark.createDataFrame(rows, SCHEMAS["csv_lines"]).write.parquet(f"{root}/csv_lines.parquet")


def test_counts_of_every_upload(spark, tmp_path):
    _write(spark, tmp_path, UPLOADS)
    found = {(r.upload_id, r.file_kind): tuple(r)[2:] for r in ingest.load_shop_uploads(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "customers"): (4, 1, 1, 2, None, None, None), (2, "products"): (3, 1, 2, 0, None, None, None),
        (3, "products"): (1, 0, 1, 0, None, None, None),
        (4, "orders"): (6, 1, 4, 1, 1, 1, 50.0), (5, "orders"): (0, 0, 0, 0, 0, 0, 0.0)}  # two orders of P1 at its newest price


def test_bad_orders_header_writes_nothing(spark, tmp_path):
    _write(spark, tmp_path, {**UPLOADS, (6, "orders"): ["order id,date", "O9,1/1/2025"]})
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    try:
        with pytest.raises(ValueError, match="lack required columns"):
            ingest.load_shop_uploads(spark, str(tmp_path))
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert not os.path.exists(tmp_path / "out")


def test_sales_sent_again_change_nothing(spark, tmp_path):
    row = ("O1", "01/07/2025", "Retail", "Cash", None, "Done", "C1", "P1", 2)
    again = ("O1", "1/7/2025", " retail ", "CASH", None, "done", "C1", "P1", 2)
    other = ("O1", "1/7/2025", "retail", "cash", None, "done", "C1", "P1", 3)
    undated = ("O2", "2025-07-01", "Retail", "Cash", None, "Done", "C1", "P1", 2)
    catalog = spark.createDataFrame([("P1", "Rose", "B", "5", 10.0, "Oil", 4)], SCHEMAS["catalog"])
    results = []
    for name, rows in (("once", [row, other, undated]), ("twice", [row, again, other, again, row, undated])):
        spark.createDataFrame(rows, SCHEMAS["shop_orders"]).write.parquet(f"{tmp_path}/{name}/shop_orders.parquet")
        catalog.write.parquet(f"{tmp_path}/{name}/catalog.parquet")
        results.append(shop.build_sales_fact(spark, f"{tmp_path}/{name}"))
    once, twice = (sorted(map(tuple, r.collect()), key=str) for r in results)
    assert once == twice and [r[-1] for r in once] == [20.0, 30.0]
    assert all("month=2025-07-01" in f for f in results[0].inputFiles())

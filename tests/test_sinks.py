"""CSV snapshots and JSON records read back to the rows that were written."""

from __future__ import annotations

import os
import tempfile

from attar.sources import sinks
from attar.sources.sinks import read_csv_snapshot, write_csv_snapshot, write_json_records
from attar.sources.tables import SCHEMAS, ShopTables
from tests.conftest import data_dir


def test_csv_snapshot_round_trip(spark):
    t = ShopTables(spark, data_dir("odd"))
    tables = {"catalog": t.catalog, "shoppers": t.shoppers, "shop_orders": t.shop_orders}
    out = os.path.join(tempfile.mkdtemp(prefix="attar-csv-"), "snapshot")
    paths = write_csv_snapshot(tables, out)
    for name, df in tables.items():
        back = read_csv_snapshot(spark, paths[name], SCHEMAS[name])
        assert back.count() == df.count()
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty(), name


def test_json_records_round_trip(spark):
    t = ShopTables(spark, data_dir("odd"))
    out = os.path.join(tempfile.mkdtemp(prefix="attar-json-"), "records")
    paths = write_json_records({"catalog": t.catalog}, out)
    back = spark.read.schema(SCHEMAS["catalog"]).json(paths["catalog"])
    assert back.exceptAll(t.catalog).isEmpty() and t.catalog.exceptAll(back).isEmpty()


def test_csv_files_stay_small(spark, monkeypatch):
    """One task reads a whole file, so a large partition is written as several."""
    monkeypatch.setattr(sinks, "CSV_ROWS", 100)
    catalog = ShopTables(spark, data_dir("sf0.001")).catalog.select("product_id").crossJoin(spark.range(20)).select("product_id").limit(450).coalesce(1)
    path = write_csv_snapshot({"catalog": catalog}, os.path.join(tempfile.mkdtemp(), "snap"))["catalog"]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 5
    assert read_csv_snapshot(spark, path, catalog.schema).exceptAll(catalog).isEmpty()
    assert read_csv_snapshot(spark, path, catalog.schema).count() == 450

"""Streams give the batch answer for any split of the input, and resume after a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from attar.operators import ledger as L
from attar.streaming import ledger_stream as ls
from tests.conftest import data_dir


def _write_parts(table_file: str, out_dir: str, parts: int, sort_by: str | None) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in arrival order."""
    t = pq.read_table(table_file)
    if sort_by:
        t = t.sort_by(sort_by)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_sales_any_split_and_restart(spark):
    root = data_dir("sf0.001")
    staged, src = tempfile.mkdtemp(prefix="attar-staged-"), tempfile.mkdtemp(prefix="attar-src-")
    parts = _write_parts(os.path.join(root, "ledger.parquet"), staged, 6, "received_at")
    batch = _rows(L.daily_sales(spark.read.parquet(*parts)))
    out = tempfile.mkdtemp(prefix="attar-out-")
    for p in parts[:3]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    ls.run_daily_sales(spark, src, out, max_files_per_trigger=1)
    for p in parts[3:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    ls.run_daily_sales(spark, src, out, max_files_per_trigger=2)
    assert _rows(ls.daily_sales_now(spark, out)) == batch
    single = tempfile.mkdtemp(prefix="attar-out-")
    ls.run_daily_sales(spark, src, single)
    assert _rows(ls.daily_sales_now(spark, single)) == batch


def test_live_metrics_equal_ledger_metrics(spark):
    root = data_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="attar-src-")
    parts = _write_parts(os.path.join(root, "ledger.parquet"), src, 4, "received_at")
    out = tempfile.mkdtemp(prefix="attar-out-")
    ls.run_live_metrics(spark, src, out, max_files_per_trigger=1)
    expected = L.ledger_metrics(spark.read.parquet(*parts)).drop("profit_margin").first()
    assert ls.live_metrics(spark, out).first() == expected
    for batch in range(4):  # every batch wrote the whole row of the files so far
        written = spark.read.parquet(os.path.join(out, "updates", f"batch_id={batch}"))
        assert written.columns == list(expected.asDict()) and written.count() == 1


def test_product_units_split(spark):
    root = data_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="attar-src-")
    parts = _write_parts(os.path.join(root, "shop_orders.parquet"), src, 5, None)
    out = tempfile.mkdtemp(prefix="attar-out-")
    ls.run_product_units(spark, src, out, max_files_per_trigger=1)
    orders = spark.read.parquet(*parts)
    expected = (orders.where("product_id IS NOT NULL").groupBy("product_id")
                .agg({"*": "count", "quantity": "sum"}).collect())
    want = sorted((r["product_id"], r["count(1)"], r["sum(quantity)"] or 0) for r in expected)
    assert _rows(ls.product_units_now(spark, out)) == want


def test_daily_sales_do_not_depend_on_session_time_zone(spark):
    root = data_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="attar-src-")
    parts = _write_parts(os.path.join(root, "ledger.parquet"), src, 3, "received_at")
    batch = _rows(L.daily_sales(spark.read.parquet(*parts)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = tempfile.mkdtemp(prefix="attar-out-")
        ls.run_daily_sales(spark, src, out, max_files_per_trigger=1)
        got = _rows(ls.daily_sales_now(spark, out))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == batch


def test_streams_before_any_input(spark):
    src = tempfile.mkdtemp(prefix="attar-src-")
    out = tempfile.mkdtemp(prefix="attar-out-")
    ls.run_live_metrics(spark, src, os.path.join(out, "live"))
    row = ls.live_metrics(spark, os.path.join(out, "live")).first()
    assert (row.total_revenue, row.total_orders, row.avg_profit_per_order, row.first_date) == (0.0, 0, 0.0, None)
    ls.run_daily_sales(spark, src, os.path.join(out, "daily"))
    assert ls.daily_sales_now(spark, os.path.join(out, "daily")).count() == 0
    ls.run_product_units(spark, src, os.path.join(out, "units"))
    assert ls.product_units_now(spark, os.path.join(out, "units")).count() == 0


def test_continuous_run_picks_up_new_files(spark):
    root = data_dir("sf0.001")
    staged, src = tempfile.mkdtemp(prefix="attar-staged-"), tempfile.mkdtemp(prefix="attar-src-")
    parts = _write_parts(os.path.join(root, "ledger.parquet"), staged, 2, "received_at")
    os.link(parts[0], os.path.join(src, os.path.basename(parts[0])))
    out = tempfile.mkdtemp(prefix="attar-out-")
    query = ls.run_live_metrics(spark, src, out, every="1 second")
    try:
        query.processAllAvailable()
        first = ls.live_metrics(spark, out).first().total_orders
        os.link(parts[1], os.path.join(src, os.path.basename(parts[1])))
        query.processAllAvailable()
        assert ls.live_metrics(spark, out).first().total_orders > first
    finally:
        query.stop()
    expected = L.ledger_metrics(spark.read.parquet(*parts)).drop("profit_margin").first()
    assert ls.live_metrics(spark, out).first() == expected


def test_dates_in_the_future_close_no_day_and_snapshots_hold_everything(spark):
    root = data_dir("sf0.001")
    src, out = tempfile.mkdtemp(prefix="attar-src-"), tempfile.mkdtemp(prefix="attar-out-")
    rows = spark.read.parquet(os.path.join(root, "ledger.parquet"))
    # Made-up typing errors: orders dated years after they arrived, in the first and in a later file.
    wrong = rows.orderBy("received_at").limit(3).withColumn("order_date", F.lit("2031-05-05 10:00:00").cast("timestamp_ntz"))
    late = wrong.withColumn("received_at", F.lit("2025-02-01 00:00:00").cast("timestamp_ntz"))
    both = rows.unionByName(wrong).unionByName(late)
    staged = tempfile.mkdtemp(prefix="attar-staged-")
    pq.write_table(both.toArrow(), os.path.join(staged, "all.parquet"))
    parts = _write_parts(os.path.join(staged, "all.parquet"), src, 7, "received_at")
    ls.run_daily_sales(spark, src, out, max_files_per_trigger=1, snapshot_every=3)
    assert _rows(ls.daily_sales_now(spark, out)) == _rows(L.daily_sales(spark.read.parquet(*parts)))
    assert sorted(d for d in os.listdir(os.path.join(out, "snapshots"))) == ["batch_id=2", "batch_id=5"]

"""Running aggregates over arriving ledger and order files.

Each job reads a folder (or file pattern) of Parquet files as a stream,
keeps its aggregate in Spark's checkpointed state store, and hands every
micro-batch's changed rows to ``foreachBatch``, which writes them under
``<out>/updates/batch_id=<n>`` with overwrite. A retried batch rewrites the
same folder, so together with the checkpoint a restart neither loses nor
double counts rows. The current result is the latest written row per key.
Every few batches it is written whole as a snapshot, so a reader needs one
snapshot and the few batches after it, however long the stream has run.

Sums of money are exact decimals, so any split of the input into batches
gives the same totals.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from attar.functions.exprs import MONEY_TYPE
from attar.operators.ledger import PROFIT_RATE, ledger_metrics_from_totals
from attar.sources.tables import SCHEMAS

#: Micro-batches from one snapshot to the next.
SNAPSHOT_EVERY = 20


def _sink(out_dir: str, keys: list[str], shape: Callable[[DataFrame], DataFrame], snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch_id={batch_id}"))
        if keys and (batch_id + 1) % snapshot_every == 0:
            current = latest_rows(batch.sparkSession, out_dir, keys, before=batch_id)
            current.write.mode("overwrite").parquet(os.path.join(out_dir, "snapshots", f"batch_id={batch_id}"))
    return write


def _run(stream: DataFrame, out_dir: str, mode: str, every: str | None = None, keys: list[str] | None = None,
         shape: Callable[[DataFrame], DataFrame] = lambda rows: rows, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the stream. Without ``every``, process everything available, then stop (and wait);
    with ``every`` (for example ``"30 seconds"``), keep running on that interval and return the query.
    ``shape`` turns a micro-batch into the rows to write, ``keys`` tell those of different batches apart."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(_sink(out_dir, keys or [], shape, snapshot_every))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _source(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _written(spark: SparkSession, folder: str) -> tuple[DataFrame | None, list[int]]:
    """All batches written to a folder and their numbers, from the list of files alone."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException:  # nothing written yet
        return None, []
    return rows, sorted({int(re.search(r"batch_id(?:=|%3D)(\d+)", path)[1]) for path in rows.inputFiles()})


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest written row per key; None before the first micro-batch.

    Reads the newest snapshot (older than batch ``before``, if given) and the batches
    after it. Without keys, the newest batch is the whole result.
    """
    updates, batches = _written(spark, os.path.join(out_dir, "updates"))
    if updates is None:
        return None
    if not keys:
        return updates.where(F.col("batch_id") == batches[-1]).drop("batch_id")
    snapshots, taken = _written(spark, os.path.join(out_dir, "snapshots"))
    taken = [n for n in taken if before is None or n < before]
    rows = updates.where(F.col("batch_id") > (taken[-1] if taken else -1))
    if taken:
        rows = rows.unionByName(snapshots.where(F.col("batch_id") == taken[-1]))
    value_cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])


def _live_totals(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.coalesce(F.sum(F.col("total_price").cast(MONEY_TYPE)), F.lit(0)).alias("revenue_dec"),
                      F.count(F.lit(1)).alias("orders"),
                      F.min("order_date").alias("first_ts"), F.max("order_date").alias("last_ts"))


def _live_row(totals: DataFrame) -> DataFrame:
    """The dashboard's row from the running totals."""
    totals = totals.select(F.col("revenue_dec").cast("double").alias("revenue"), "orders",
                           F.to_date("first_ts").alias("first_date"), F.to_date("last_ts").alias("last_date"))
    return ledger_metrics_from_totals(totals, PROFIT_RATE, with_margin=False)


def run_live_metrics(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Process every ledger file available under ``source``; each micro-batch writes the whole dashboard row."""
    return _run(_live_totals(_source(spark, source, "ledger", max_files_per_trigger)), out_dir, "complete", every, shape=_live_row)


def live_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dashboard row that the newest micro-batch wrote (zeros before any input)."""
    row = latest_rows(spark, out_dir, [])
    return row if row is not None else _live_row(_live_totals(spark.createDataFrame([], SCHEMAS["ledger"])))


def run_daily_sales(spark: SparkSession, source: str, out_dir: str, late_days: int = 45,
                    max_files_per_trigger: int | None = None, every: str | None = None,
                    snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Process ledger files into per-day revenue and orders, accepting rows up to ``late_days`` late.

    The watermark trails the newest event by ``late_days + 1`` days; days older than
    that are final and leave the state store. A row's event is its order date, or its
    arrival where that is earlier, so a date mistyped into the future doesn't close
    days that are still open. Orders dated after their arrival are kept apart by it
    (``since``) and added up when the result is read.
    """
    ledger = _source(spark, source, "ledger", max_files_per_trigger)
    # The order date has no time zone; its calendar day, as midnight UTC, is the event time,
    # so neither the day a row lands on nor the watermark depends on the session's zone.
    since = F.least(F.to_date("order_date"), F.to_date("received_at"))
    event_ts = F.make_timestamp(F.year(since), F.month(since), F.dayofmonth(since), F.lit(0), F.lit(0), F.lit(0),
                                F.lit("UTC"))
    events = (ledger.where(F.col("order_date").isNotNull())
              .withColumns({"day": F.to_date("order_date"), "since": since, "event_ts": event_ts})
              .withWatermark("event_ts", f"{late_days + 1} days"))
    daily = (events.groupBy(F.window("event_ts", "1 day").alias("w"), "since", "day")
             .agg(F.sum(F.col("total_price").cast(MONEY_TYPE)).alias("revenue_dec"),
                  F.count(F.lit(1)).alias("orders"))
             .select("day", "since", "revenue_dec", "orders"))
    return _run(daily, out_dir, "update", every, keys=["day", "since"], snapshot_every=snapshot_every)


DAILY_STATE = "day date, since date, revenue_dec decimal(38,10), orders bigint"
UNITS_STATE = "product_id string, orders bigint, units bigint"


def daily_sales_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day totals from the stream's outputs."""
    rows = latest_rows(spark, out_dir, ["day", "since"])
    rows = rows if rows is not None else spark.createDataFrame([], DAILY_STATE)
    rows = rows.groupBy("day").agg(F.sum("revenue_dec").alias("revenue_dec"), F.sum("orders").alias("orders"))
    revenue = F.col("revenue_dec").cast("double")
    return rows.select("day", revenue.alias("revenue"), "orders", (F.lit(PROFIT_RATE) * revenue).alias("daily_profit"))


def run_product_units(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Process order-row files into running order rows and units per product key."""
    orders = _source(spark, source, "shop_orders", max_files_per_trigger)
    per = (orders.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    return _run(per, out_dir, "update", every, keys=["product_id"])


def product_units_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current order rows and units per product key from the stream's outputs."""
    rows = latest_rows(spark, out_dir, ["product_id"])
    rows = rows if rows is not None else spark.createDataFrame([], UNITS_STATE)
    return rows.select("product_id", "orders", F.col("units").cast("long").alias("units"))


LIVE_METRICS_STREAM_SQL = """
WITH t AS (SELECT coalesce(CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS rev, count(*) AS n,
                  CAST(min(order_date) AS DATE) AS first_date, CAST(max(order_date) AS DATE) AS last_date FROM ledger)
SELECT round_even(rev * 100.0, 0) / 100.0 AS total_revenue, CAST(n AS BIGINT) AS total_orders,
       round_even(rev / nullif(n, 0) * 100.0, 0) / 100.0 AS avg_order_value,
       round_even(0.6 * rev * 100.0, 0) / 100.0 AS estimated_profit,
       CASE WHEN n > 0 THEN round_even(0.6 * rev / n * 100.0, 0) / 100.0 ELSE 0.0 END AS avg_profit_per_order,
       first_date, last_date
FROM t
"""

PRODUCT_UNITS_STREAM_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
"""

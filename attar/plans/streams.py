"""Streaming jobs over the tables as they stand: each file present is one arrival.

With ``spark.attar.outputDir`` set, a job keeps its stream checkpoint and results
between runs, and each run picks up only files it has not processed. A landing
folder that files keep arriving in is read by the functions of
``attar.streaming.ledger_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attar.session import state_dir
from attar.sources.tables import table_path
from attar.streaming import ledger_stream as ls


def _file_pattern(root: str, table: str) -> str:
    """A glob naming the table's file: the stream source lists patterns, not single files."""
    path = table_path(root, table)
    return path[:-1] + "[" + path[-1] + "]"


def live_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    out = state_dir(spark, "live_metrics", root)
    ls.run_live_metrics(spark, _file_pattern(root, "ledger"), out)
    return ls.live_metrics(spark, out)


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    out = state_dir(spark, "daily_sales", root)
    ls.run_daily_sales(spark, _file_pattern(root, "ledger"), out)
    return ls.daily_sales_now(spark, out)


def product_units_stream(spark: SparkSession, root: str) -> DataFrame:
    out = state_dir(spark, "product_units", root)
    ls.run_product_units(spark, _file_pattern(root, "shop_orders"), out)
    return ls.product_units_now(spark, out)

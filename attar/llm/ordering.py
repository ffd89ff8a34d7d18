"""Running totals over all rows of a table in a given order, without gathering them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attar.session import checkpoint_root


def running_total(rows: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come earlier in ``order``.

    Each task adds up its own range of the order; the result is checkpointed, and
    one shift for each task, a table bounded by the number of partitions, makes
    the sums global. Keys should be nearly unique, as equal ones share a task.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.withColumn("_amount", amount.cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = rows.withColumns({"_amount": F.lit(0).cast("long"), "_task": F.lit(0), "_within": F.lit(0).cast("long")}).schema
    placed = ordered.mapInArrow(_running, schema).checkpoint()
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy("_task").agg(F.sum("_amount").alias("n"))
              .select("_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_shift")))
    return (placed.join(F.broadcast(shifts), "_task").withColumn(name, F.col("_shift") + F.col("_within"))
            .select(*rows.columns, name))


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, task = 0, TaskContext.get().partitionId()
    for batch in batches:
        amounts = batch.column("_amount").to_numpy()
        ends = total + np.cumsum(amounts)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ends), task, np.int32)), pa.array(ends - amounts)],
                                         names=[*batch.schema.names, "_task", "_within"])
        total = int(ends[-1]) if len(ends) else total

"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: there is no
ring table to keep, and one more shard takes its share of rows from all others
while no row moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.session import checkpoint_root


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``.

    Slots number the rows of a shard from 0 without gaps. Each task numbers its
    own rows; the numbered rows are checkpointed, and one offset for each task
    and shard, a table bounded by the number of partitions, makes the numbers
    global. No shard is ever gathered or sorted, so a key that holds a third of
    all rows costs nothing extra. Null keys share one shard; repeated rows get a
    slot each; an empty table gives an empty result. Other columns pass through,
    except that columns named like the new ones are replaced.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.drop("shard", "grown_shard", "slot")
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash"))
    numbered = keyed.mapInArrow(
        lambda batches: _number(batches, shards),
        keyed.select("row").schema.add("shard", "integer").add("grown_shard", "integer").add("task", "integer").add("nth", "long"),
    ).checkpoint()
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("shard", "task").agg(F.count("*").alias("n"))
               .select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (numbered.join(F.broadcast(offsets), ["shard", "task"])
            .select("row.*", "shard", "grown_shard", (F.col("offset") + F.col("nth")).alias("slot")))


def _number(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(shards, dtype=np.int64)
    task = TaskContext.get().partitionId()
    for batch in batches:
        keys = batch.column("hash").to_numpy().view(np.uint64)
        shard = jump_hash(keys, shards)
        nth = np.zeros(len(shard), dtype=np.int64)
        for s in np.unique(shard):
            own = np.flatnonzero(shard == s)
            nth[own] = seen[s] + np.arange(len(own))
            seen[s] += len(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(shard.astype(np.int32)), pa.array(jump_hash(keys, shards + 1).astype(np.int32)),
             pa.array(np.full(len(shard), task, dtype=np.int32)), pa.array(nth)],
            names=["row", "shard", "grown_shard", "task", "nth"])

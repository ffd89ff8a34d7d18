"""K-means on wide vectors whose columns are spread over tasks (Lloyd's algorithm).

The vectors are cut into chunks of rows and blocks of columns. In each round a
block's task measures how far its columns are from its slice of every centroid.
The partial distances of a chunk are added up, which gives the nearest centroid of
each vector, and every block then moves its own slice of the centroids. Only
distances and cluster numbers travel, never the vectors. Components are integers
and all sums are exact, so the result doesn't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.session import checkpoint_root

#: Vectors in a chunk, and columns in a block.
CHUNK, BLOCK = 4096, 16
#: Components up to this size keep every distance of up to 128 columns within 64 bits.
LARGEST = 2**27


def integer_vectors(rows: DataFrame, vector: str, width: int, scale: int) -> DataFrame:
    """Keep rows whose vector has ``width`` finite components, each turned into floor(scale * x)."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (rows.where((F.size(vector) == width) & whole)
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))))


def _cut(batches: Iterator[pa.RecordBatch], width: int, chunk: int) -> Iterator[pa.RecordBatch]:
    """Chunks of rows, each with its ids and one row for each block of columns."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), chunk):
            ids = batch["id"][at:at + chunk]
            values = batch["vector"][at:at + chunk].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width)
            if np.abs(values).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} have no exact 64-bit distances")
            starts = range(0, width, BLOCK)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([number] * len(starts), pa.int64()), "block": pa.array([s // BLOCK for s in starts], pa.int32()),
                "ids": pa.array([ids.to_pylist()] + [None] * (len(starts) - 1), pa.list_(pa.int64())),
                "columns": pa.array([values[:, s:s + BLOCK].astype(np.int32).tobytes() for s in starts], pa.binary())})
            number += 1


def _columns(data: bytes, block: int, width: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, min(BLOCK, width - block * BLOCK)).astype(np.int64)


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per chunk: the number of the nearest centroid of each vector, and its squared distance."""
    k, width = centroids.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial = []
            for block, data in zip(batch["block"].to_pylist(), batch["columns"].to_pylist()):
                own = _columns(data, block, width)
                partial.append(np.stack([((own - c) ** 2).sum(axis=1) for c in centroids[:, block * BLOCK:(block + 1) * BLOCK]], axis=1).tobytes())
            yield pa.RecordBatch.from_pydict({"chunk": batch["chunk"], "partial": pa.array(partial, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        distances = sum(np.frombuffer(p, np.int64).reshape(-1, k) for p in table["partial"].to_pylist())
        nearest = distances.argmin(axis=1)  # the first of equals
        return pa.table({"chunk": table["chunk"][:1], "nearest": pa.array([nearest.astype(np.int32).tobytes()], pa.binary()),
                         "distance": pa.array([distances.min(axis=1).tobytes()], pa.binary())})

    measured = blocks.select("chunk", "block", "columns").mapInArrow(measure, "chunk long, partial binary")
    return measured.groupBy("chunk").applyInArrow(add, "chunk long, nearest binary, distance binary")


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; an empty one stays."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, data, nearest in zip(*(batch[c].to_pylist() for c in ("block", "columns", "nearest"))):
                own, to = _columns(data, block, width), np.frombuffer(nearest, np.int32)
                total = sums.setdefault(block, np.zeros((k, own.shape[1] + 1), np.int64))
                total[:, 0] += np.bincount(to, minlength=k)
                for cluster in np.unique(to):
                    total[cluster, 1:] += own[to == cluster].sum(axis=0)
        for block, total in sums.items():
            cluster, column = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block] * total.size, pa.int32()), "cluster": pa.array(cluster.ravel(), pa.int32()),
                                              "part": pa.array(column.ravel(), pa.int32()), "total": pa.array(total.ravel(), pa.int64())})

    spread = F.explode(F.sequence(F.lit(0), F.lit((width - 1) // BLOCK))).alias("block")
    nearest = _nearest(blocks, centroids).select("chunk", "nearest", spread)
    totals = (blocks.select("chunk", "block", "columns").join(nearest, ["chunk", "block"]).drop("chunk").mapInArrow(add, "block int, cluster int, part int, total long")
              .groupBy("block", "cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    new = centroids.copy()
    rows = {(r["block"], r["cluster"], r["part"]): int(r["total"]) for r in totals.collect()}  # one number for each component
    for (block, cluster, part), total in rows.items():
        count = rows[block, cluster, 0]
        if part and count:
            new[cluster, block * BLOCK + part - 1] = total // count
    return new


def cluster(rows: DataFrame, id_column: str, vector: str, first: np.ndarray, rounds: int = 10, chunk: int = CHUNK) -> tuple[DataFrame, np.ndarray]:
    """Per row: id, cluster and squared distance after ``rounds`` moves of the centroids, which come second.

    ``rows`` hold integer vectors of equal width, as :func:`integer_vectors` returns
    them, and ``first`` the starting centroids, one a row. Of equally near centroids
    the one with the smallest number wins. A centroid without vectors stays where it
    is. Repeated and null ids are rows like any other. Other columns are ignored. No
    rows give no rows.
    """
    checkpoint_root(rows.sparkSession)
    width, centroids = first.shape[1], first.astype(np.int64)
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    blocks = (named.mapInArrow(lambda b: _cut(b, width, chunk), "chunk long, block int, ids array<long>, columns binary")
              .repartition("chunk", "block").checkpoint())
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, nearest, distance in zip(*(batch[c].to_pylist() for c in ("ids", "nearest", "distance"))):
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "cluster": pa.array(np.frombuffer(nearest, np.int32)),
                                                  "distance": pa.array(np.frombuffer(distance, np.int64))})

    ids = blocks.where("block = 0").select("chunk", "ids")
    found = ids.join(_nearest(blocks, centroids), "chunk").drop("chunk").mapInArrow(label, "id long, cluster int, distance long")
    return found.withColumnRenamed("id", id_column), centroids


def first_vectors(rows: DataFrame, id_column: str, vector: str, k: int, seed: int) -> np.ndarray:
    """Starting centroids: the vectors of the ``k`` rows with the smallest SHA-256 of ``seed:id``, in that order.

    Rows without an id come last; fewer rows give fewer centroids.
    """
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256).asc_nulls_last(), F.col(vector).asc()]
    return np.atleast_2d(np.array([r[0] for r in rows.orderBy(*order).limit(k).select(vector).collect()], np.int64))

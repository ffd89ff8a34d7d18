"""Documents in blocks of bounded size, and packed messages between blocks and buckets.

Jobs that compare all texts with each other first shuffle the texts once, into
blocks by a hash of the row. A block then sends each distinct item once, packed
with those for the same bucket, and gets one answer back. A word or passage that
a third of all documents hold is thus one item a block, not one a document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20


def in_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The rows with a column ``block``, partitioned by it, and the number of blocks.

    The block follows from doc_id and text alone, so a task that runs again
    after the loss of an executor makes the same blocks. There are at least as
    many as shuffle partitions.
    """
    total = documents.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(math.ceil(total / block_bytes), spread)
    return documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).repartition("block"), n


def pack(*arrays: np.ndarray | bytes, level: int = 1) -> bytes:
    """Several arrays in one compressed message."""
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    sizes = np.array([len(p) for p in parts], dtype=np.int64).tobytes()
    return zstandard.ZstdCompressor(level=level).compress(sizes + b"".join(parts))


def unpack(message: bytes, *kinds: type | None) -> list:
    """The arrays of a message; ``None`` among the kinds leaves that part as bytes."""
    data = zstandard.ZstdDecompressor().decompress(message)
    ends = np.cumsum(np.frombuffer(data, np.int64, len(kinds))) + 8 * len(kinds)
    starts = [8 * len(kinds), *ends[:-1]]
    return [data[s:e] if k is None else np.frombuffer(data[s:e], k) for k, s, e in zip(kinds, starts, ends)]


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by bucket, then by hash; the buckets present, and where each begins and ends."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((hashes, bucket))
    present, starts = np.unique(bucket[order], return_index=True)
    return order, present, np.append(starts, len(order))


def messages(kind: str, buckets: np.ndarray, block: int, sent: list[bytes]) -> pa.Table:
    return pa.table({"bucket": pa.array(buckets, pa.int32()), "block": pa.array([block] * len(sent), pa.int32()), kind: pa.array(sent, pa.binary())})


def send_hashes(hashes: list[np.ndarray], block: int, buckets: int, owners: list[int] | None = None) -> pa.Table:
    """Each distinct hash of a block once, as the 32 bits that its bucket does not imply, and whether the block repeats it.

    With ``owners``, a name for each array, only hashes of different owners
    count as repeated, so copies of an owner in other blocks do not.
    """
    distinct, first, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_index=True, return_counts=True)
    tags = np.zeros(0, np.uint32)
    if owners is not None:
        names = (np.array(owners, np.int64).view(np.uint64) & np.uint64(2**32 - 1)).astype(np.uint32)
        tags = np.repeat(names, [len(h) for h in hashes])[first]
    order, present, ends = by_bucket(distinct, buckets)
    short, again = (distinct[order] >> np.uint64(32)).astype(np.uint32), counts[order] > 1
    tags = tags[order] if owners is not None else tags
    return messages("sent", present, block, [pack(short[s:e], np.packbits(again[s:e]), tags[s:e]) for s, e in zip(ends, ends[1:])])


def find_repeated(table: pa.Table) -> pa.Table:
    """For every hash sent to a bucket, whether it occurs again anywhere.

    Two hashes may share their bucket and 32 bits by chance; callers compare
    what is behind the hashes.
    """
    parts = [unpack(m, np.uint32, np.uint8, np.uint32) for m in table["sent"].to_pylist()]
    values, tags = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    tags = tags if len(tags) else np.arange(len(values))
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
    starts = np.flatnonzero(new)
    differ = np.minimum.reduceat(tags[order], starts) != np.maximum.reduceat(tags[order], starts)
    again, at = np.zeros(len(values), bool), 0
    again[order] = differ[np.cumsum(new) - 1]
    answers = []
    for short, inside, _ in parts:
        twice = again[at:at + len(short)] | np.unpackbits(inside, count=len(short)).astype(bool)
        answers.append(pack(np.packbits(twice), np.array([len(short)], np.int64)))
        at += len(short)
    return pa.table({"bucket": table["bucket"], "block": table["block"], "answer": pa.array(answers, pa.binary())})


def repeated_hashes(hashes: list[np.ndarray], answers: pa.Table, buckets: int) -> np.ndarray:
    """Those of the hashes that a block sent which occur again, sorted."""
    distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    order, *_ = by_bucket(distinct, buckets)
    parts = [unpack(m, np.uint8, np.int64) for m in answers.sort_by("bucket")["answer"].to_pylist()]
    again = np.zeros(len(distinct), bool)
    again[order] = np.concatenate([np.zeros(0, bool), *[np.unpackbits(bits, count=int(n[0])).astype(bool) for bits, n in parts]])
    return distinct[again]

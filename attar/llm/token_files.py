"""Tokenized documents in searchable files, one wavelet matrix for each shard.

Documents are put into the order of their ids and encoded task by task. Each task
cuts its range into shards of bounded size. A shard is one row and one Parquet
file: the ids of its documents, where they end, and the bit-planes of all their
tokens. Spark commits the files, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attar.llm.ordering import running_total
from attar.llm.token_counts import SPLIT_PATTERN
from attar.llm.wavelet import WaveletMatrix

#: Tokens after which a shard is closed; a longer document makes a longer shard.
SHARD_TOKENS = 4 << 20
#: Ends each document.
END = 0


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))


SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, ends array<long>, bits binary, ones binary"


def _shard(number: int, doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(texts))
    bits, ones = matrix.to_bytes()
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([number], pa.int64()), "n_tokens": pa.array([matrix.size], pa.int64()), "doc_ids": pa.array([doc_ids], longs),
        "ends": pa.array([np.cumsum([len(t) for t in texts])], longs), "bits": pa.array([bits], pa.binary()), "ones": pa.array([ones], pa.binary())})


def write_tokens(documents: DataFrame, vocabulary: bytes, path: str, special: dict[str, int] | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the tokens of every whole text, each followed by ``END``, in ascending order of ``doc_id``.

    ``vocabulary`` is the content of a rank file, ``special`` names strings that are
    one token. A null text is an empty one. Rows without an id come first. Rows with
    the same id follow each other by a hash of the text, so no id needs to fit one
    task. No documents give no shards. Other columns are ignored.
    """
    held, special = documents.sparkSession.sparkContext.broadcast(vocabulary), tuple((special or {}).items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = _encoding(held.value, special).encode_to_numpy, TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.append(np.append(tokens(text.as_py() or "", allowed_special="all"), np.uint32(END)))
                doc_ids.append(doc_id)
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield _shard(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield _shard(number, doc_ids, texts)

    order = ["doc_id", "_tie"]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_tie", F.xxhash64("text"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.from_bytes(row["n_tokens"], row["bits"], row["ones"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: doc_id, start, n_tokens, and the CRC-32 of its tokens as 32-bit integers.

    ``start`` counts the tokens of all documents before it, in all shards.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, ends = _matrix(row).ids(), np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(tokens[s:e].tobytes()) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "shard": pa.array([row["shard"]] * len(sums), pa.int64()),
                    "start": pa.array(starts, pa.int64()), "n_tokens": pa.array(ends - starts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = running_total(shards.select("shard", "n_tokens"), ["shard"], F.col("n_tokens"), "before").select("shard", "before")
    found = shards.mapInArrow(read, "doc_id long, shard long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, without unpacking the shards."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"shard": batch["shard"], "n": pa.array([_matrix(r).count(token) for r in batch.to_pylist()], pa.int64())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("shard", "n_tokens", "bits", "ones")
    return shards.mapInArrow(count, "shard long, n long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Each occurrence of ``token``: the document, and its place among the document's tokens."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, ends = _matrix(row), np.array(row["ends"])
                places = np.array([matrix.find(token, i) for i in range(matrix.count(token))], np.int64)
                document = np.searchsorted(ends, places, side="right")
                starts = np.concatenate([[0], ends])[document]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([row["doc_ids"][d] for d in document], pa.int64()), "place": pa.array(places - starts, pa.int64())})

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(find, "doc_id long, place long")

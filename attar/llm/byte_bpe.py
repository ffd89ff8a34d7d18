"""Byte-level BPE over a corpus: each distinct word is encoded once for all documents.

Words repeat far more often than texts. Every block of documents sends its
distinct words to buckets by hash; a bucket merges those of all blocks, encodes
each word once and returns its ids; the block puts them back in the places where
the word stands. Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from attar.llm.blocks import in_blocks, pack, unpack
from attar.llm.token_counts import SPLIT_PATTERN

#: Smaller blocks take less memory; larger ones send fewer words.
BLOCK_BYTES = 14 << 20

_split = regex.compile(SPLIT_PATTERN).findall


@lru_cache(maxsize=1)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(vocabulary: bytes) -> np.ndarray:
    ranks = _ranks(vocabulary)
    table = np.full(max(ranks.values(), default=0) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class BlockWords:
    """The distinct words of a block, and where they stand in its texts."""

    def __init__(self, texts: list[str], buckets: int):
        number: dict[str, int] = defaultdict()
        number.default_factory = number.__len__  # a new word gets the next number
        self.places = []
        for text in texts:
            words = _split(text)
            self.places.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        words = sorted(number)
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int32, len(words))
        order = np.argsort(bucket, kind="stable")
        #: All words by bucket and then alphabetically, their numbers, and where each bucket begins.
        self.words = [words[i] for i in order.tolist()]
        self.numbers = np.fromiter(map(number.__getitem__, self.words), np.int64, len(words))
        self.buckets, self.starts = np.unique(bucket[order], return_index=True)


def _texts(table: pa.Table) -> list[str]:
    return [t or "" for t in table.column("text").to_pylist()]


def encode(documents: DataFrame, vocabulary: bytes, digests: bool = False, keep_ids: bool = False) -> DataFrame:
    """Replace the column ``text`` by ``ids``, the tokens of the whole text.

    ``vocabulary`` is the content of a rank file, whose size is fixed. Each
    match of the split pattern is encoded separately, without special tokens.
    Null and empty texts have no ids; repeated rows are encoded alike; other
    columns pass through, but one named ``ids`` or ``block`` is replaced or dropped.
    With ``digests``, the same tasks decode the ids again and return what
    ``digest`` would instead of them, or beside them with ``keep_ids``.
    """
    documents = documents.drop("ids", "block")
    held = documents.sparkSession.sparkContext.broadcast(vocabulary)
    blocks, n = in_blocks(documents, BLOCK_BYTES)

    def ask(table: pa.Table) -> pa.Table:
        own = BlockWords(_texts(table), n)
        ends = [*own.starts[1:].tolist(), len(own.words)]
        sent = [pack(np.array([len(w.encode()) for w in own.words[s:e]], np.int32), "".join(own.words[s:e]).encode(), level=6)
                for s, e in zip(own.starts.tolist(), ends)]
        return pa.table({"bucket": pa.array(own.buckets, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(sent), pa.int32()),
                         "words": pa.array(sent[:len(own.buckets)], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        encode_word, ids, answers = _encoding(held.value).encode_ordinary, {}, []
        for message in table["words"].to_pylist():
            sizes, joined = unpack(message, np.int32, None)
            ends = np.cumsum(sizes).tolist()
            words = [joined[s:e] for s, e in zip([0, *ends], ends)]
            ids.update({w: encode_word(w.decode()) for w in words if w not in ids})
            own = [ids[w] for w in words]
            answers.append(pack(np.array([len(i) for i in own], np.int32), np.array([t for i in own for t in i], np.int32), level=6))
        return pa.table({"bucket": table["bucket"], "block": table["block"], "answer": pa.array(answers, pa.binary())})

    def reassemble(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = BlockWords(_texts(table), n)
        parts = [unpack(m, np.int32, np.int32) for m in answers.sort_by("bucket")["answer"].to_pylist()]
        sizes, flat = (np.concatenate([np.zeros(0, np.int32), *p]) for p in (zip(*parts) if parts else ([], [])))
        if len(sizes) != len(own.words):
            raise RuntimeError("a block's words differ from those it asked for")
        size, start = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        size[own.numbers], start[own.numbers] = sizes, np.cumsum(sizes) - sizes
        values, lengths = [np.zeros(0, np.int32)], [0]
        for places in own.places:
            sizes = size[places]
            ends = np.cumsum(sizes)
            lengths.append(int(sizes.sum()))
            values.append(flat[np.repeat(start[places] - ends + sizes, sizes) + np.arange(lengths[-1])])
        column = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate(values), pa.int32()))
        encoded = table.drop_columns(["text", "block"]).append_column("ids", column)
        return _decode(encoded, held.value, keep_ids) if digests else encoded

    asked = blocks.groupBy("block").applyInArrow(ask, "bucket int, block int, words binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "bucket int, block int, answer binary")
    rest = blocks.drop("text", "block").schema
    schema = rest.add("ids", ArrayType(IntegerType())) if keep_ids or not digests else rest
    schema = _digest_schema(schema) if digests else schema
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(reassemble, schema)


def _digest_schema(rest: StructType) -> StructType:
    return rest.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")


def _decode(table: pa.Table, vocabulary: bytes, keep_ids: bool = False) -> pa.Table:
    """Join ids with the bytes of their tokens; digest both sides of the join."""
    token_bytes = _token_bytes(vocabulary)
    sizes, ids_sha, decoded_sha = [], [], []
    for ids in table.column("ids"):
        own = ids.values.to_numpy()
        sizes.append(len(own))
        ids_sha.append(hashlib.sha256(" ".join(map(str, own.tolist())).encode()).hexdigest())
        decoded_sha.append(hashlib.sha256(b"".join(token_bytes[own])).hexdigest())
    return ((table if keep_ids else table.drop_columns(["ids"])).append_column("n_tokens", pa.array(sizes, pa.int64()))
            .append_column("ids_sha256", pa.array(ids_sha, pa.string())).append_column("decoded_sha256", pa.array(decoded_sha, pa.string())))


def digest(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Decode ``ids`` and replace them by n_tokens and the SHA-256 of the ids and of the decoded bytes."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode(pa.Table.from_batches([batch]), held.value).to_batches()

    return encoded.mapInArrow(decode, _digest_schema(encoded.drop("ids").schema))

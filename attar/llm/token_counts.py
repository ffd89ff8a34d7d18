"""Exact token counts of texts of any length, by overlap resynchronisation.

A tokenizer's memory grows with its input. Huge texts are therefore encoded in
overlapping chunks with offsets. Two neighbouring chunks are spliced at a
boundary between words that both agree on; where their overlap has none, it is
widened. The result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CHUNK = 100_000
OVERLAP = 1_000
#: The pattern by which byte-level BPE vocabularies of this kind split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a boundary that the pattern may look at.
LOOKAHEAD = 4
#: Words whose counts a task remembers, and the longest that it does.
REMEMBERED, LONGEST = 400_000, 40


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordCounter:
    """Splits texts into words and asks the tokenizer once for the tokens of each."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.margin = LOOKAHEAD + max(map(len, self.special), default=0)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._known: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self._split(text)
        return [w for piece in self._special.split(text) for w in ([piece] if piece in self.special else self._split(piece))]

    def counts(self, words: list[str]) -> list[int]:
        """Tokens of each word."""
        known = self._known
        new = list({w for w in words if w not in known})
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(words))
            for at in range(0, len(new), 4096):
                group = new[at:at + 4096]
                known.update(zip(group, map(len, self.tokenizer.encode_batch_fast(group, add_special_tokens=False))))
        found = [known[w] for w in words]
        for w in new:
            if len(w) > LONGEST:
                del known[w]
        return found

    def encode(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Offset of each boundary between words, both ends included, and the number of tokens before it."""
        words = self.words(text)
        offsets, before = np.zeros(len(words) + 1, dtype=np.int64), np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum([len(w) for w in words], out=offsets[1:])
        np.cumsum(self.counts(words), out=before[1:])
        return offsets + start, before


def count_tokens(counter: WordCounter, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text.

    From a boundary between words on, the split pattern sees only what follows.
    A boundary that the left chunk finds far enough from its end is therefore
    one of the whole text, and the right chunk is exact from there on. "Far
    enough" is the longest special string plus the pattern's lookahead.
    """
    if len(text) <= chunk:
        return sum(counter.counts(counter.words(text)))
    start, end, step = 0, chunk, chunk
    offsets, before = counter.encode(text[:end], 0)
    total, skipped = 0, 0
    while end < len(text):
        width, right_end = overlap, min(end + step, len(text))
        while True:
            begin = max(start, end - width)
            right_offsets, right_before = counter.encode(text[begin:right_end], begin)
            shared, left_at, right_at = np.intersect1d(offsets, right_offsets, assume_unique=True, return_indices=True)
            stable = np.flatnonzero((shared <= end - counter.margin) & (before[left_at] > skipped))
            if len(stable) or begin == start:
                break
            width *= 2
        if len(stable):
            cut = stable[-1]
            total += int(before[left_at[cut]]) - skipped
            start, skipped, step = begin, int(right_before[right_at[cut]]), chunk
        else:  # the widest overlap is all of the left chunk, which the right one then replaces
            step = right_end - start
        offsets, before, end = right_offsets, right_before, right_end
    return total + int(before[-1]) - skipped


_counter = lru_cache(maxsize=1)(WordCounter)


def _count(batches: Iterator[pa.RecordBatch], vocabulary, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(vocabulary.value)
    for batch in batches:
        counts = [count_tokens(counter, t, chunk, overlap) if t else 0 for t in batch.column("text").to_pylist()]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(counts, pa.int64())], names=[*rest, "n_tokens"])


def add_token_counts(rows: DataFrame, vocabulary: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Replace the column ``text`` by ``n_tokens``, the tokens of the whole text.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file of a byte-level
    BPE with the split pattern above; its size is fixed, so it is broadcast. A
    null text counts as an empty one and has no tokens. Special strings inside a
    text are one token each, as is the tokenizer's default. Other columns pass
    through; a column named ``n_tokens`` is replaced.
    """
    rows = rows.drop("n_tokens")
    held = rows.sparkSession.sparkContext.broadcast(vocabulary)
    schema = rows.drop("text").schema.add("n_tokens", "long")
    return rows.mapInArrow(lambda batches: _count(batches, held, chunk, overlap), schema)

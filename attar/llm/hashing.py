"""Vectorized hashing of words and byte windows inside tasks.

A text is a numpy array of its UTF-8 bytes. ``prefix_sums`` makes one pass over
it; the 64-bit hash of any span then costs two look-ups, whatever its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space: everything but space and tab to carriage return.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of lower-cased words of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next text."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(1 << 16, 1 << (n - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if len(have) <= 1 << 22:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all of its 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal byte strings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_spans(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, is_word: np.ndarray) -> np.ndarray:
    """Hash of each word of the lower-cased text, in order."""
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    starts, ends = word_spans(data, is_word)
    return span_hashes(prefix_sums(data), starts, ends)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for i in range(1, k):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + n]
    return mix(total + np.uint64(k))


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a string column; a null text is an empty one."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]

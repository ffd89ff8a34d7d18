"""A fixed-size set filter that tasks test before they shuffle anything.

The filter has the same number of bits whatever it holds, so its broadcast size
is bounded. A fuller filter only lets more rows through to the exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bit_filter(hashes: DataFrame, column: str, size: int = BITS) -> np.ndarray:
    """2**size bits (2 MB unless set), one set for the low bits of each 64-bit hash in ``column``."""
    low = F.col(column).bitwiseAND(F.lit(2**size - 1))
    rows = (hashes.select(low.alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
            .toArrow())
    words = np.zeros(2**size // 64, dtype=np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash was certainly not put into the filter."""
    low = hashes & np.uint64(64 * len(words) - 1)
    return (words[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)

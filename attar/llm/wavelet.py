"""A wavelet matrix: a sequence of token ids that can be searched where it lies.

The ids are stored bit by bit, from the highest bit down. After each bit all ids
with a 0 move before those with a 1, in order, so that equal ids end up side by
side. A count of the ones before every block of bits then answers three questions
without unpacking the sequence: which id stands at a place, how often an id occurs
before a place, and where its n-th occurrence is (Claude, Navarro and Ordonez, 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits whose ones are counted together.
BLOCK = 2048


def _places(ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the zeros and of the ones; on random bits faster than masks."""
    return np.flatnonzero(~ones), np.flatnonzero(ones)


@dataclass
class Plane:
    """One bit of every id, packed, with the number of ones before each block."""

    bits: np.ndarray
    ones: np.ndarray
    zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        whole = np.zeros(-(-len(bits) // BLOCK) * BLOCK // 8, np.uint8)
        whole[:len(packed)] = packed
        ones = np.concatenate([[0], np.bitwise_count(whole.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64).cumsum()])
        return cls(packed, ones.astype(np.uint32), int(len(bits) - ones[-1]))

    def get(self, at: int) -> int:
        return int(self.bits[at >> 3] >> (at & 7) & 1)

    def rank(self, at: int) -> int:
        """Ones before ``at``."""
        block = at // BLOCK
        rest = np.unpackbits(self.bits[block * BLOCK // 8:(at + 7) // 8], count=at - block * BLOCK, bitorder="little")
        return int(self.ones[block]) + int(rest.sum())

    def select(self, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) 1, or 0."""
        before = self.ones.astype(np.int64) if bit else np.arange(len(self.ones)) * BLOCK - self.ones
        block = int(np.searchsorted(before, nth, side="right")) - 1
        inside = np.unpackbits(self.bits[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(inside == bit)[nth - int(before[block])])


class WaveletMatrix:
    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for level in reversed(range(width)):
            bits = (ids >> ids.dtype.type(level) & ids.dtype.type(1)).astype(np.uint8)
            planes.append(Plane.of(bits))
            zeros, ones = _places(bits.view(bool))
            ids = np.concatenate([ids.take(zeros), ids.take(ones)])
        return cls(len(ids), planes)

    def to_bytes(self) -> tuple[bytes, bytes]:
        """All bit-planes, and all counts of ones."""
        return b"".join(p.bits.tobytes() for p in self.planes), b"".join(p.ones.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, size: int, bits: bytes, ones: bytes) -> WaveletMatrix:
        packed, counts = -(-size // 8), -(-size // BLOCK) + 1
        counted = np.frombuffer(ones, np.uint32).reshape(-1, counts)
        planes = [Plane(np.frombuffer(bits, np.uint8, packed, i * packed) if packed else np.zeros(0, np.uint8), own, size - int(own[-1]))
                  for i, own in enumerate(counted)]
        return cls(size, planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the moves from the last bit up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            zeros, ones = _places(np.unpackbits(plane.bits, count=self.size, bitorder="little").view(bool))
            back = np.empty_like(ids)
            back[zeros], back[ones] = ids[:plane.zeros], ids[plane.zeros:] | ids.dtype.type(1 << level)
            ids = back
        return ids.astype(np.uint32)

    def __getitem__(self, at: int) -> int:
        """The id at a place."""
        token = 0
        for plane in self.planes:
            bit, ones = plane.get(at), plane.rank(at)
            at = plane.zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last bit."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for plane, level in zip(self.planes, reversed(range(len(self.planes)))):
            ones = plane.rank(start), plane.rank(end)
            start, end = (plane.zeros + ones[0], plane.zeros + ones[1]) if token >> level & 1 else (start - ones[0], end - ones[1])
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``, or in all."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) occurrence of ``token``."""
        start, end = self._range(token, self.size)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level, plane in enumerate(reversed(self.planes)):
            at = plane.select(1, at - plane.zeros) if token >> level & 1 else plane.select(0, at)
        return at

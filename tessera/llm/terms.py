"""Hashes of the words of many texts at once, for use inside Arrow tasks.

The words of a whole Arrow batch are hashed with array arithmetic over the
batch's bytes: a running polynomial sum gives the hash of any byte range from
its two ends, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 4_000_000

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            def powers(base: int) -> np.ndarray:
                factors = np.full(max(n, CHUNK_BYTES) * 5 // 4, base, np.uint64)
                factors[0] = 1
                return np.cumprod(factors)

            self.up, self.down = powers(BASE), powers(INVERSE)
        return self.up, self.down


_POWERS = _Powers()


class Words:
    """The words of some texts: ``start`` and ``end`` in bytes, the text each belongs to, and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        self.start = np.flatnonzero(inside & (~before | first))
        self.end = np.flatnonzero(before & (~inside | first))
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        #: Word number at which each text begins, and the total.
        self.first = np.searchsorted(self.start, offsets)
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])


def byte_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, row after the last, bytes, offsets of the texts in them) for runs of rows of a few MB.

    A null text is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def chunks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yields (first row, row after the last, words) for runs of rows of a few MB.

    A null text has no words.
    """
    for row, end, data, offsets in byte_runs(pc.utf8_lower(texts) if lower else texts):
        yield row, end, Words(data, offsets, word_bytes)

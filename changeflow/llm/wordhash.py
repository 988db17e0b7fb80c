"""Words of Arrow text columns as arrays of 64-bit hashes.

Operators that compare word sequences work on these arrays inside Spark tasks.
A column is hashed from its UTF-8 buffer, some megabytes at a time, so memory
does not depend on how long a text or a batch is beyond the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

# Bytes inside words that white space separates (all but space, tab, line feed, vertical tab, form feed, return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Bytes inside words of letters and digits: 0-9, a-z and everything outside ASCII. Meant for lower-cased text.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of consecutive rows: byte spans within ``text``, hashes, and each row's first word and byte."""

    first_row: int
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_starts: np.ndarray
    row_bytes: np.ndarray

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """Row number in the column, first word and end of the row's words."""
        for i in range(len(self.row_starts) - 1):
            yield self.first_row + i, int(self.row_starts[i]), int(self.row_starts[i + 1])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    v = values.astype(_U, copy=True)
    v ^= v >> _U(30)
    v *= _U(0xBF58476D1CE4E5B9)
    v ^= v >> _U(27)
    v *= _U(0x94D049BB133111EB)
    v ^= v >> _U(31)
    return v


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=_U)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return self.up, self.down


_POWERS = _Powers()


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and row bounds of runs of whole rows of a string column. A null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(column: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of a string column, in chunks of whole rows. ``lower`` turns A-Z into a-z first."""
    for row, text, bounds in text_chunks(column):
        yield _hash_chunk(row, LOWER[text] if lower else text, bounds, inside)


def hash_word(word: str) -> int:
    """Hash of one word, as ``hash_words`` gives it."""
    return int(next(hash_words(pa.array([word]), np.ones(256, dtype=bool))).hashes[0])


def _hash_chunk(first_row: int, text: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    n = len(text)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[text]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _POWERS.of(n + 1)
    sums = np.zeros(n + 1, dtype=_U)
    np.cumsum(_BYTE_VALUES[text] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first_row, text, starts, ends, hashes, np.searchsorted(starts, bounds), bounds)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; empty for fewer words."""
    if len(hashes) < n:
        return np.zeros(0, dtype=_U)
    count = len(hashes) - n + 1
    total = np.zeros(count, dtype=_U)
    for i in range(n):
        total = total * _U(_BASE) + hashes[i:i + count]
    return mix(total)

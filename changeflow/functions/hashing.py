"""32-bit Murmur3 string hash compatible with keys written by JVM CDC tools.

Row keys of wide-column stores were written with the Scala library's
``MurmurHash3.stringHash``: Murmur3 (x86, 32-bit) with seed ``0xf7ca7fd2``
over the UTF-16 code units of the string, two units per block as
``(first << 16) + second``, a trailing odd unit mixed alone, and the unit
count as the final length. Spark's own ``hash`` uses another seed and byte
layout, so this hash is computed in a vectorised pandas UDF: numpy runs the
mixing rounds for a whole Arrow batch at once, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Murmur3 constants (x86, 32-bit) and the Scala string-hash seed.
STRING_SEED = 0xF7CA7FD2
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35

_CHUNK = 2048


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _scramble(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(C1)
    k = _rotl(k, 15)
    return k * np.uint32(C2)


def _hash_units(units: list[np.ndarray]) -> np.ndarray:
    """Hash equal-treatment rows of UTF-16 units; returns uint32 per row."""
    n = len(units)
    lengths = np.fromiter((len(u) for u in units), dtype=np.int64, count=n)
    width = int(lengths.max()) if n else 0
    mat = np.zeros((n, width + 1), dtype=np.uint32)
    for row, u in enumerate(units):
        mat[row, : len(u)] = u
    h = np.full(n, STRING_SEED, dtype=np.uint32)
    for block in range(width // 2):
        active = lengths >= 2 * block + 2
        data = (mat[:, 2 * block] << np.uint32(16)) + mat[:, 2 * block + 1]
        mixed = h ^ _scramble(data)
        mixed = _rotl(mixed, 13) * np.uint32(5) + np.uint32(MIX_ADD)
        h = np.where(active, mixed, h)
    odd = (lengths % 2) == 1
    last = mat[np.arange(n), np.maximum(lengths - 1, 0)]
    h = np.where(odd, h ^ _scramble(last), h)
    h = h ^ lengths.astype(np.uint32)
    h ^= h >> np.uint32(16)
    h = h * np.uint32(FMIX1)
    h ^= h >> np.uint32(13)
    h = h * np.uint32(FMIX2)
    h ^= h >> np.uint32(16)
    return h


def string_hash_values(values: pd.Series) -> pd.Series:
    """Hash every string of a pandas Series; NULL stays NULL."""
    present = values.notna().to_numpy()
    strings = values[present].tolist()
    units = [np.frombuffer(s.encode("utf-16-be"), dtype=">u2").astype(np.uint32) for s in strings]
    hashes = np.zeros(len(units), dtype=np.uint32)
    # Rows of similar length share a block matrix, so one long text does not
    # widen the matrix of every short one.
    order = np.argsort([len(u) for u in units], kind="stable")
    for start in range(0, len(order), _CHUNK):
        idx = order[start : start + _CHUNK]
        hashes[idx] = _hash_units([units[i] for i in idx])
    out = pd.Series(pd.array([None] * len(values), dtype="Int32"), index=values.index)
    out[present] = hashes.view(np.int32)
    return out


@pandas_udf(T.IntegerType())
def _string_hash_udf(values: pd.Series) -> pd.Series:
    with np.errstate(over="ignore"):
        return string_hash_values(values)


def string_hash(col: Column | str) -> Column:
    """Column of the compatible 32-bit string hash (NULL for NULL input)."""
    return _string_hash_udf(F.col(col) if isinstance(col, str) else col)

"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of its rows as JSON, that an operator sends whole to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def json_bytes(df: DataFrame) -> int:
    """Measured size of all rows of ``df`` as JSON."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` for the side of a join that is sent to every executor if it is small, and shuffled otherwise."""
    return F.broadcast(df) if json_bytes(df) <= limit else df


def broadcast_parts(df: DataFrame, key: str | Column, limit: int = BROADCAST_BYTES) -> list[DataFrame]:
    """``df`` cut by a hash of ``key`` into parts small enough to broadcast, one part if it is small itself."""
    parts = json_bytes(df) // limit + 1
    if parts == 1:
        return [F.broadcast(df)]
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)) for i in range(parts)]

"""Stretches of text that repeat one period of words over and over.

Periods are searched by octaves, from 2**k to below 2**(k+1) words. For each octave a
document is cut into overlapping tiles around boundaries 2**(k+1) words apart, close
enough for every run of four periods to hold one. In its tile, the Z-function of the
words behind the boundary and that of the words before it, read backwards, tell how
far each period reaches both ways. Tiles know nothing of each other; Spark brings
the fragments of each document and period together and joins those that overlap.
Tiles are only solved where hashes of neighbouring words repeat at such a distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import broadcast_if_small
from changeflow.llm.wordhash import Words, hash_words, mix
from changeflow.session import cut_lineage

# A run has at least this many periods and this many words.
MIN_PERIODS = 4
MIN_WORDS = 6

RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def z_values(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal the first words."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=100_000)
def prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def solve_tile(words: np.ndarray, boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Stretches of at least two periods of this octave around the boundary: ``(period, start, end)``."""
    span = 2 << octave
    before, behind = words[max(boundary - span, 0):boundary].tolist(), words[boundary:boundary + 2 * span].tolist()
    ahead = z_values(behind)
    # Words before the boundary, then all words up to a period behind it, both read backwards.
    backwards = before[::-1] + [-1] + behind[:span][::-1] + before[::-1]
    back = z_values(backwards)
    known = min(span, len(behind))
    for period in range(1 << octave, min(span, len(behind))):
        reach = min(back[len(before) + 1 + known - period], len(before))
        if reach + ahead[period] < period:
            continue
        # What repeats a shorter period that divides this one belongs to the run of that period.
        if not any(ahead[period // p] >= period - period // p for p in prime_factors(period)):
            yield period, boundary - reach, boundary + period + ahead[period]


def fragments(words: Words) -> Iterator[tuple[int, int, int, int]]:
    """Row, period, start and end of the stretches found in each tile of these rows' words."""
    counts = np.diff(words.row_starts)
    # A value of its own behind each row keeps stretches within rows.
    line = np.insert(words.hashes, words.row_starts[1:], np.arange(len(counts), dtype=np.uint64))
    row_starts = words.row_starts[:-1] + np.arange(len(counts))
    octave, grams, size = 0, line, 1
    while MIN_PERIODS << octave <= counts.max(initial=0):
        span = 2 << octave
        if octave > 1:
            grams = mix(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
            size *= 2
        hits = []
        for shift in (0, span - size):
            blocks = np.resize(grams[shift:], -(-max(len(grams) - shift, 0) // span) * span).reshape(-1, span)
            same = (blocks[:, span // 2:] == blocks[:, :1]).any(axis=1)
            hits.append((np.flatnonzero(same) + (shift > 0)) * span)
        for boundary in np.union1d(*hits).tolist():
            for period, start, end in solve_tile(line, boundary, octave):
                row = int(np.searchsorted(row_starts, start, side="right")) - 1
                yield row + words.first_row, period, start - int(row_starts[row]), end - int(row_starts[row])
        octave += 1


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of each text that has any, by ``id`` and ``text_key``, from the columns ``id``, ``text_key`` and ``text``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(2)):
                rows, *columns = list(zip(*fragments(words))) or [()] * 4
                kept = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c, pa.int64()) for c in columns)],
                                                 ["id", "text_key", "period", "start", "end"])

    found = docs.select("id", "text_key", "text").mapInArrow(
        solve, f"id {id_type}, text_key long, period long, start long, end long")
    # Stretches of one period that share at least that many words are parts of the same run.
    order = Window.partitionBy("id", "text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("begins", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
    runs = (begins.withColumn("run", F.sum("begins").over(order)).groupBy("id", "text_key", "period", "run")
            .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))))
    return runs.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def without_repeats(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words outside all runs and those of the first period of a run, unless another run repeats them."""
    if not runs:
        return words
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    start, period, length = (np.array([run[name] for run in runs]) for name in ("start", "period", "length"))
    np.add.at(inside, start + period, 1)
    np.add.at(inside, start + length, -1)
    return list(compress(words, np.cumsum(inside[:-1]) == 0))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its ``runs`` and the ``collapsed`` text that keeps one period of each.

    Words are what white space separates, numbered from 0. A run is a longest
    possible stretch with smallest period q that has at least 4 * q and at least 6
    words; runs are ordered by start, then period. The collapsed text has single
    spaces. A null, empty or blank text has no runs and collapses to an empty one.
    Rows that repeat an id are treated each by its own text. Long texts are read
    whole, tile by tile. Further columns are ignored; an empty table gives an empty
    result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    runs = cut_lineage(find_runs(texts)).withColumnsRenamed({"id": "run_id", "text_key": "run_key"})

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b" ".join(without_repeats((text or b"").split(), found or []))
                     for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    same = F.col("id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    joined = texts.join(broadcast_if_small(runs), same, "left").select("id", "text", "runs")
    done = joined.mapInArrow(collapse, f"id {id_type}, runs {RUNS}, collapsed string")
    return done.select(F.col("id").alias(id_col), F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "collapsed")

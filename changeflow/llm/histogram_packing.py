"""Packing documents into full training sequences from the histogram of their lengths.

Windows of a whole sequence, half of one, a quarter and so on are filled by at most
three documents each. Which combinations of lengths fill a window is enumerated, and
non-negative least squares says how often to repeat each so that together they use up
the histogram. Repeats are rounded down. The documents left over are cut as needed and
fill, one after another, the few tokens that windows leave free, then further
sequences. Everything has an address on one line of tokens, which is cut into
sequences; what lies behind the last full one forms sequences of 2048, 1024, ...
tokens, so nothing is padded.

The plan depends on the number of documents of each length alone. Spark counts and
numbers the documents of each length and gives each its address.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import broadcast_if_small
from changeflow.session import cut_lineage, prepare, read_table

CAPACITY = 4096
END_ID = 2

# Lengths count in steps of this part of a window; smaller windows than this are not planned.
UNITS = 128

# Pieces numbered together.
GROUP_ROWS = 200_000

# Words whose ids a task remembers.
CACHED_WORDS = 500_000

# Lower-case words that normalising leaves alone, and marks that form a token of their own behind them.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?&$#*-]*)")

# Byte-level vocabularies spell bytes as characters: printable ones as themselves, the others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: b if b in PRINTABLE else 256 + sum(c not in PRINTABLE for c in range(b)) for b in range(256)}


# ------------------------------------------------------------------ tokens

def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of words as little-endian bytes, for vocabularies that drop white space and never merge across it."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text.lower())
        if plain:
            # Goes to the merges directly, which takes a sixth of the time.
            spelt = plain[1].encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = as_bytes([token.id for token in self.tokenizer.model.tokenize(spelt)])
            if plain[2]:
                ids += self[plain[2].encode()]
        else:
            ids = as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def document(self, text: bytes | None) -> bytes:
        """Ids of a text and the end id."""
        return b"".join(map(self.__getitem__, (text or b"").split())) + as_bytes([END_ID])


def tokenize(texts: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pieces of each text: full sequences first, then the rest."""
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary())):
                ids = words.document(text.as_py())
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            kept = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            columns = list(zip(*pieces)) or [()] * 4
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c, pa.int64()) for c in columns)],
                                             ["id", "text_key", "start", "length", "ids_crc32", "doc_tokens"])

    return texts.mapInArrow(
        cut, f"id {id_type}, text_key long, start long, length long, ids_crc32 long, doc_tokens long")


# -------------------------------------------------------------------- plan

def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x`` without negative values that brings ``a @ x`` closest to ``b``, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(4 * len(b)):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=0) <= 1e-6 * max(b.max(initial=0), 1):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            negative = used & (best <= 0)
            if not negative.any():
                break
            x += (x[negative] / (x[negative] - best[negative])).min() * (best - x)
            used &= x > 1e-9
            x[~used] = 0
        x = best
    return x


def combinations(sizes: np.ndarray, total: int) -> list[tuple[int, ...]]:
    """Up to three of the sizes, in ascending order, that add up to ``total``."""
    have = set(sizes.tolist())
    pairs = {t: [(a, t - a) for a in sorted(have) if 2 * a <= t and t - a in have] for t in range(total + 1)}
    triples = [(a, *pair) for a in sorted(have) if a < total for pair in pairs[total - a] if a <= pair[0]]
    return [(t,) for t in (total,) if t in have] + pairs[total] + triples


@dataclass
class Filled:
    """``n`` neighbouring windows from ``address`` on, each with documents of these lengths from these ranks on."""

    address: int
    window: int
    n: int
    lengths: list[int]
    ranks: list[int]

    @property
    def free(self) -> int:
        return self.window - sum(self.lengths)


@dataclass
class Plan:
    """Filled windows, and where the loose tokens go: runs of equal gaps, by their place in the line of loose tokens."""

    capacity: int
    total: int
    filled: list[Filled]
    lines: list[int] = field(default_factory=list)
    gaps: list[tuple[int, int, int]] = field(default_factory=list)  # address, free tokens, step to the next gap

    def __post_init__(self) -> None:
        line = 0
        for f in self.filled:
            if f.free:
                self.lines.append(line)
                self.gaps.append((f.address + sum(f.lengths), f.free, f.window))
                line += f.n * f.free
        self.lines.append(line)
        self.gaps.append((self.end, max(self.total - self.end, 1), 0))
        # Where sequences start behind the last full one.
        self.edges = [self.total - self.total % self.capacity]
        for bit in reversed(range(self.capacity.bit_length() - 1)):
            if self.total >> bit & 1:
                self.edges.append(self.edges[-1] + (1 << bit))

    @property
    def end(self) -> int:
        return self.filled[-1].address + self.filled[-1].n * self.filled[-1].window if self.filled else 0

    def slots(self) -> list[tuple[int, int, int, int, int]]:
        """Length, first and end rank, first address and step of the documents in filled windows."""
        return [(length, rank, rank + f.n, f.address + sum(f.lengths[:i]), f.window)
                for f in self.filled for i, (length, rank) in enumerate(zip(f.lengths, f.ranks))]

    def cut(self, line: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Pieces of loose tokens: length, sequence and offset."""
        while length:
            at = bisect_right(self.lines, line) - 1
            address, free, step = self.gaps[at]
            nth, used = divmod(line - self.lines[at], free)
            address += nth * step + used
            if address < self.edges[0]:
                first, end = address - address % self.capacity, address - address % self.capacity + self.capacity
            else:
                edge = bisect_right(self.edges, address)
                first, end = self.edges[edge - 1], self.edges[edge]
            piece = min(length, free - used, end - address)
            yield piece, first, address - first
            line, length = line + piece, length - piece

    def sequence(self, address: Column) -> Column:
        """The address at which the sequence of an address starts."""
        return F.greatest(address - address % self.capacity, *[F.when(address >= e, F.lit(e)) for e in self.edges])


def fill_windows(counts: dict[int, int], window: int) -> Iterator[tuple[int, list[int]]]:
    """How many windows take documents of which lengths; takes them from ``counts``."""
    unit = window // UNITS
    stock: dict[int, list[int]] = defaultdict(list)
    for length in sorted(counts):
        if counts[length] and length <= window:
            stock[-(-length // unit)].append(length)
    sizes = np.array(sorted(stock), dtype=int)
    ways = combinations(sizes, UNITS)
    if not ways:
        return
    uses = np.zeros((len(sizes), len(ways)))
    for column, way in enumerate(ways):
        np.add.at(uses[:, column], np.searchsorted(sizes, way), 1)
    repeats = nonnegative_least_squares(uses, np.array([sum(counts[k] for k in stock[s]) for s in sizes], dtype=float))
    for column in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[column] + 1e-6)
        while wanted:
            lengths = []
            for size in ways[column]:
                # The longest of one size meet the shortest of the others.
                choice = reversed(stock[size]) if not lengths else stock[size]
                lengths.append(next((k for k in choice if counts[k] > lengths.count(k)), 0))
            if not all(lengths):
                break
            n = min(wanted, *(counts[k] // lengths.count(k) for k in lengths))
            for k in lengths:
                counts[k] -= n
            wanted -= n
            yield n, lengths


def make_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Where documents of each length go, given how many there are."""
    total, left = sum(k * n for k, n in counts.items()), dict(counts)
    placed: dict[int, int] = defaultdict(int)
    filled, address, window = [], 0, capacity
    while window >= UNITS:
        for n, lengths in fill_windows(left, window):
            ranks = []
            for length in lengths:
                ranks.append(placed[length])
                placed[length] += n
            filled.append(Filled(address, window, n, lengths, ranks))
            address += n * window
        window //= 2
    # Windows are given up from the end until the loose tokens fill all gaps.
    while filled and address > total:
        last = filled[-1]
        n = min(last.n, -(-(address - total) // last.window))
        last.n, address = last.n - n, address - n * last.window
        if not last.n:
            filled.pop()
    return Plan(capacity, total, filled)


# ------------------------------------------------------------------- spark

def numbered(rows: DataFrame, value: str, group: list[str], groups: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of a group, without sorting a large group in one task."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "text_key", "start"), F.lit(groups)))
    sums = rows.groupBy(*group, "part").agg(F.sum(value).alias("sum"))
    earlier = sums.withColumn("earlier", F.sum("sum").over(Window.partitionBy(*group).orderBy("part")) - F.col("sum")).drop("sum")
    order = Window.partitionBy(*group, "part").orderBy("id", "text_key", "start").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(earlier, [*group, "part"]).withColumn("before", F.col("earlier") + F.sum(value).over(order) - F.col(value))


def cut_loose(texts: DataFrame, loose: DataFrame, plan: Plan, vocabulary: str) -> DataFrame:
    """Tokenise again the documents with loose pieces and cut these where the plan has room."""
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary)
        for batch in batches:
            rows, pieces = [], []
            for row, (text, parts) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist())):
                ids = words.document(text.as_py())
                for part in parts:
                    start = part["start"]
                    for length, sequence, offset in plan.cut(part["before"], part["length"]):
                        rows.append(row)
                        pieces.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                                       sequence, offset))
                        start += length
            columns = list(zip(*pieces)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    parts = loose.groupBy(F.col("id").alias("loose_id"), F.col("text_key").alias("loose_key")).agg(
        F.collect_list(F.struct("start", "length", "before")).alias("parts"))
    same = F.col("id").eqNullSafe(F.col("loose_id")) & (F.col("text_key") == F.col("loose_key"))
    found = texts.join(broadcast_if_small(cut_lineage(parts)), same).select("id", "text", "parts")
    # Equal rows each give the pieces of all of them.
    return found.mapInArrow(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                                 "sequence_id long, offset long").distinct()


def pack_by_histogram(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Columns: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. ``capacity`` is a power of two. Few documents
    are cut besides those longer than a sequence. A null text counts as empty and
    still takes its end token. Rows that repeat an id are packed each. Further
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    pieces = cut_lineage(tokenize(texts, vocabulary, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = make_plan(counts, capacity)
    groups = sum(counts.values()) // GROUP_ROWS + 1
    slots = spark.createDataFrame(plan.slots(), "slot_length long, first long, last long, address long, step long")
    ranked = numbered(pieces.withColumn("one", F.lit(1)), "one", ["length"], groups).withColumnRenamed("before", "rank")
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    # Kept, since both the documents in windows and the loose ones are read from it.
    placed = cut_lineage(ranked.join(F.broadcast(slots), fits, "left").drop("part", "earlier", "one"))
    address = F.col("address") + (F.col("rank") - F.col("first")) * F.col("step")
    whole = placed.where("address IS NOT NULL").withColumn("at", address).withColumn("sequence_id", plan.sequence(F.col("at")))
    loose = numbered(placed.where("address IS NULL").withColumn("all", F.lit(0)), "length", ["all"], groups)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = whole.withColumn("offset", F.col("at") - F.col("sequence_id")).select(columns).unionByName(
        cut_loose(texts, loose, plan, vocabulary))
    return packed.withColumnRenamed("id", id_col)


def full_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, by default with the vocabulary of word ends in ``TOKENIZER_DIR``."""
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_by_histogram(read_table(prepare(spark), data_dir, "documents"), file)

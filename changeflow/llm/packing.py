"""Packing tokenised documents into training sequences of a fixed length.

Only how many pieces have each length decides where they go, so the packing is
planned on those counts, whose number the sequence length bounds. Pieces above a
third of a sequence pair up, at most two to a sequence, each with the longest
partner that fits; shorter ones then go where they leave the least room. The
plan says which sequences the n-th piece of a length goes to; Spark numbers the
pieces of each length and places them.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import cut_lineage, prepare, read_table

CAPACITY = 1024
END_ID = 2

# How byte-level vocabularies split text before merging bytes: contractions, letters, digits, the rest, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Pieces numbered together; a length with more is numbered in several groups.
GROUP_ROWS = 200_000

PIECES = "piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, rank_from long, rank_to long, per_sequence long, sequence_from long, offset_from long"


# Texts with special tokens or very long runs of white space, which the fast tokenizer treats otherwise or fails on.
UNUSUAL = re.compile(r"<\|endoftext\|>|\s{5000}")


def load_encoding(ranks_file: str):
    """Tokenizer from a file of base64 tokens and their ids; the full definition beside it serves unusual texts."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")

    def encode(text: str) -> list[int]:
        return full.encode(text, add_special_tokens=False).ids if UNUSUAL.search(text) else fast.encode_ordinary(text)

    return encode


def tokenize(docs: DataFrame, ranks_file: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; of a longer document the first may be shorter."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks_file)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                edges = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*pieces)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])], ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(cut, f"id {id_type}, {PIECES}")


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Each slot sends the pieces of one length numbered from ``rank_from`` up to
    ``rank_to`` to consecutive sequences, ``per_sequence`` to each, side by side.
    """
    left, placed, slots = dict(counts), dict.fromkeys(counts, 0), []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, sequences)
    gaps: list[int] = []
    opened = 0

    def free(gap: int, first: int, n: int) -> None:
        if n and gap:
            if gap not in room:
                insort(gaps, gap)
            room.setdefault(gap, []).append((first, n))

    def put(length: int, n: int, per_sequence: int, first: int, offset: int) -> None:
        slots.append((length, placed[length], placed[length] + n, per_sequence, first, offset))
        placed[length] += n
        left[length] -= n

    large = sorted(k for k in counts if 3 * k > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fits = [k for k in large if k <= capacity - length and (left[k] if k != length else left[k] > 1)]
        partner = fits[-1] if fits else 0
        n = left[length] if not fits else left[length] // 2 if partner == length else min(left[length], left[partner])
        put(length, n, 1, opened, 0)
        if partner:
            put(partner, n, 1, opened, length)
        free(capacity - length - partner, opened, n)
        opened += n
    for length in sorted((k for k in counts if 3 * k <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                free(capacity, opened, n)
                opened += n
                continue
            gap = gaps[at]
            first, n = room[gap].pop()
            if not room[gap]:
                del room[gap]
                gaps.pop(at)
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            put(length, used * each, each, first, capacity - gap)
            free(gap - each * length, first, used)
            free(gap, first + used, n - used)
    return slots


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null text counts as empty and still takes
    its end token. Rows that repeat an id are packed each. Further columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(tokenize(docs, ranks_file, id_col, text_col, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), SLOTS))
    groups = sum(counts.values()) // GROUP_ROWS + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = pieces.groupBy("length", "part").count().selectExpr(
        "length", "part", "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS earlier")
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.expr(
        "earlier + row_number() OVER (PARTITION BY length, part ORDER BY id, piece) - 1"))
    placed = ranked.join(slots, "length").where("rank >= rank_from AND rank < rank_to")
    nth = F.expr("rank - rank_from")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("sequence_from") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("offset_from") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def default_ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024 tokens."""
    return pack(read_table(prepare(spark), data_dir, "documents"), default_ranks_file())

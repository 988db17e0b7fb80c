"""Families of near copies: documents whose sets of word runs (shingles) are alike.

Documents with equal sets count once. Of the others, only those that share one of
their rarest shingles can be alike enough, so these are compared. Where sets must be
alike in nearly all shingles, they also agree in a whole part of the order of all
shingles; unlike single shingles, such parts stay rare however many texts there are,
so they are looked up instead. The documents found are put in
blocks, and the order of all shingles is cut into fragments: each fragment of two
blocks gives partial overlaps, and their sums are the overlaps of every pair. A
family of thousands is thus many small comparisons of equal size, and only the
links that hold it together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.tables import broadcast_if_small, broadcast_parts
from changeflow.llm.wordhash import Words, gram_hashes, hash_words, mix
from changeflow.session import cut_lineage, prepare, read_table

# Documents of a block, fragments of the shingle order, and shingles compared at once.
BLOCK_DOCS, FRAGMENTS, COLUMNS = 128, 4, 8192

# Share of a set's shingles kept beyond those that decide. Rarer ones are found among more of them, so fewer
# documents meet by common passages; fewer take less room.
SPARE = 0.1

# Percentage from which parts of sets are looked up. Parts have seven shingles or more on average then.
PARTS_FROM = 90

# Bounds of the set sizes that are cut into equally many parts, and shingles that a part needs to be rare.
SIZE_STEPS, RARE = np.unique(np.floor(1.25 ** np.arange(150)).astype(np.int64)), 3

# Times that texts are read to find the documents to compare, before shuffling all texts costs less.
READS = 8

# Shingles are numbers below this.
TOP = 1 << 63


def shingle_sets(words: Words, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles; a row with fewer words than a shingle has one, of all its words."""
    grams = gram_hashes(words.hashes, size) >> np.uint64(1)
    for row, start, end in words.rows():
        if end - start < size:
            own = gram_hashes(words.hashes[start:end], end - start) >> np.uint64(1) if end > start else grams[:0]
        else:
            own = np.sort(grams[start:end - size + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        yield row, own.astype(np.int64)


def part_digests(grams: np.ndarray, mixed: np.ndarray, percent: int) -> np.ndarray:
    """Digests of parts of a set; sets that are alike have one in common.

    The order of all shingles is cut into more parts than alike sets can have
    differences, so some parts are equal. There are enough of these for one to have
    ``RARE`` shingles, unless more parts than the spare ones have fewer: then all count.
    A set is cut for each step of sizes that a smaller set like it can have.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    first, last = np.searchsorted(SIZE_STEPS, [-(-percent * len(grams) // 100), len(grams)], side="right") - 1
    found = []
    for step in range(first, last + 1):
        differences = int(SIZE_STEPS[step + 1] - 1) * (100 - percent) // percent
        spare = -(-differences // 16)
        parts = differences + spare + 1
        edges = np.searchsorted(grams, (TOP - 1) // parts * np.arange(1, parts))
        bounds = np.concatenate([[0], edges, [len(grams)]])
        rare = np.diff(bounds) >= RARE
        if parts - rare.sum() > spare:
            rare[:] = True
        places = mix(np.arange(parts, dtype=np.uint64) + np.uint64(step << 40))
        found.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + places)[rare])
    return np.concatenate(found).view(np.int64)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document (``id``, ``text``): size ``n`` and digests ``d1``, ``d2`` of its set, and its ``marks``.

    From ``PARTS_FROM`` percent on, these are digests of its parts. Otherwise they are all
    its shingles below a limit that holds for every document, and at least as many as
    decide whether two documents can be alike.
    """
    limit = int(TOP * min(1.0, 1 - percent / 100 + SPARE))

    def marks(grams: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        if percent >= PARTS_FROM and len(grams):
            return part_digests(grams, mixed, percent)
        return grams[:max(np.searchsorted(grams, limit), deciding(len(grams), percent))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, marked = [], [], [], []
            for words in hash_words(batch.column(1), lower=True):
                for _, grams in shingle_sets(words, size):
                    mixed = mix(grams.view(np.uint64))
                    sizes.append(len(grams))
                    first.append(mixed.sum(dtype=np.uint64))
                    second.append(mix(mixed).sum(dtype=np.uint64))
                    marked.append(marks(grams, mixed))
            ends = np.cumsum([0, *map(len, marked)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*marked, np.zeros(0, np.int64)]))],
                ["id", "n", "d1", "d2", "marks"])

    return docs.mapInArrow(sign, "id long, n long, d1 long, d2 long, marks array<long>")


def deciding(n: int, percent: int) -> int:
    """Shingles of a set of ``n``, first in any common order, of which a set that is alike must have one."""
    return n - -(-percent * n // 100) + 1 if n else 0


def sharing(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``gram`` for the rarest shingles of each set, where another set may have them too."""
    grams = sets.select("id", F.explode("marks").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    shared = grams.join(common, "gram").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("grams"))
    shared = shared.join(sets.groupBy("id").agg(F.max("n").alias("n"), F.max(F.size("marks")).alias("low")), "id")
    # Shingles of one set only come first in the order, so they use up places.
    places = f"n - CAST(ceil({percent} * n / 100) AS int) + 1 - (low - size(grams))"
    return shared.select("id", F.explode(F.expr(f"slice(grams, 1, CAST(greatest(0, {places}) AS int)).gram")).alias("gram"))


def block_pairs(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of documents that share shingles or parts (``gram``), and the pairs of blocks to compare."""
    same = Window.partitionBy("gram")
    met = cut_lineage(postings.select("id", "gram", F.min("id").over(same).alias("lead"), F.max("id").over(same).alias("last"))
                      .where("lead < last").drop("last"))
    hubs = met.groupBy("id").agg(F.min("lead").alias("hub"))
    parts = hubs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    blocks = cut_lineage(hubs.join(parts, "hub").select(
        "id", F.struct("hub", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("block")))
    uses = met.select("id", "gram").join(blocks, "id").select("gram", "block").distinct()
    pairs = uses.withColumnRenamed("block", "left").join(uses.withColumnRenamed("block", "right"), "gram")
    return blocks, pairs.where("left <= right").select("left", "right").distinct()


MEMBERS = "array<struct<id: long, d1: long, n: long, grams: array<long>>>"


def fragments(docs: DataFrame, size: int) -> DataFrame:
    """Sets of the documents (``id``, ``block``, ``text``), cut into fragments of the shingle order."""
    edges = np.array([TOP // FRAGMENTS * i for i in range(1, FRAGMENTS)], dtype=np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(2), lower=True):
                rows, sets = zip(*shingle_sets(words, size))
                pieces = [piece for grams in sets for piece in np.split(grams, np.searchsorted(grams, edges))]
                again = pa.array(np.repeat(rows, FRAGMENTS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(again), batch.column(1).take(again),
                     pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(rows))),
                     pa.array(np.repeat([int(mix(s.view(np.uint64)).sum(dtype=np.uint64) >> np.uint64(1)) for s in sets], FRAGMENTS)),
                     pa.array(np.repeat([len(s) for s in sets], FRAGMENTS)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pieces)]), pa.int32()), np.concatenate(pieces))],
                    ["id", "block", "fragment", "d1", "n", "grams"])

    cells = docs.mapInArrow(cut, "id long, block struct<hub: long, part: long>, fragment int, d1 long, n long, grams array<long>")
    return cells.groupBy("block", "fragment").agg(
        F.array_sort(F.collect_list(F.struct("id", "d1", "n", "grams"))).alias("members"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common shingles of every set on the left with every set on the right."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    both = [*left, *right]
    owner = np.repeat(np.arange(len(both)), [len(g) for g in both])
    values, column = np.unique(np.concatenate(both), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, len(values), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(both), min(COLUMNS, len(values) - first)), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total.astype(np.int32)


def partial_overlaps(units: DataFrame) -> DataFrame:
    """Overlaps within one fragment, row by row, for each pair of blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b in zip(batch.column(3), batch.column(4)):
                sides = [[g.values.to_numpy() for g in side.values.field("grams")] for side in (a, b)]
                out.append(overlaps(*sides).ravel())
            ends = np.cumsum([0, *map(len, out)])
            ids = [pa.ListArray.from_arrays(c.offsets, c.flatten().field(f)) for c in batch.columns[3:5] for f in ("id", "n")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*out, np.zeros(0, np.int32)]))],
                ["left", "right", "fragment", "left_ids", "left_n", "right_ids", "right_n", "overlaps"])

    block = "struct<hub: long, part: long>"
    return units.select("left", "right", "fragment", "a", "b").mapInArrow(
        count, f"left {block}, right {block}, fragment int, left_ids array<long>, left_n array<long>, "
               "right_ids array<long>, right_n array<long>, overlaps array<int>")


def links(partial: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``-``b`` that connect what is alike in each pair of blocks, from the summed overlaps."""
    summed = partial.groupBy("left", "right").agg(
        *(F.first(c).alias(c) for c in ("left_ids", "left_n", "right_ids", "right_n")), F.collect_list("overlaps").alias("parts"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for row in zip(*batch.columns):
                a, na, b, nb = (c.values.to_numpy() for c in row[:4])
                common = sum(p.values.to_numpy() for p in row[4].values).reshape(len(a), len(b))
                alike = 100 * common >= percent * (na[:, None] + nb[None, :] - common)
                least_a, least_b = a.copy(), b.copy()
                while True:
                    new_a = np.minimum(least_a, np.where(alike, least_b[None, :], TOP - 1).min(axis=1))
                    new_b = np.minimum(least_b, np.where(alike, new_a[:, None], TOP - 1).min(axis=0))
                    if (new_a == least_a).all() and (new_b == least_b).all():
                        break
                    least_a, least_b = new_a, new_b
                edges.append(np.stack([np.concatenate([a, b]), np.concatenate([least_a, least_b])]))
            found = np.concatenate([*edges, np.zeros((2, 0), np.int64)], axis=1)
            found = np.unique(found[:, found[0] != found[1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return summed.select("left_ids", "left_n", "right_ids", "right_n", "parts").mapInArrow(connect, "a long, b long")


def read_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Texts of the documents in blocks. The other texts are passed over where they are read, not shuffled."""
    parts = broadcast_parts(blocks, "id")
    found = [rows.join(part, "id").select("id", "block", "text") for part in (parts if len(parts) <= READS else [blocks])]
    return reduce(DataFrame.unionByName, found)


def find_families(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the least id of its family.

    Shingles are runs of ``size`` words between white space, A-Z lower-cased. Two
    documents are linked when their common shingles are at least ``percent`` of
    all that either has; a family is what links connect. Null and blank texts have
    no shingles and stay alone. Ids are integers; rows that repeat an id belong to
    one family, and a row without an id stays alone. Further columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(signatures(rows, size, percent))
    usable = signed.where("n > 0 AND id IS NOT NULL")
    equal = cut_lineage(usable.groupBy("n", "d1", "d2").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    repeated = equal.where("copies > 1").select("n", "d1", "d2", "first")
    later = signed.select("id", "n", "d1", "d2").join(repeated, ["n", "d1", "d2"]).where("id > first").select("id")
    single = usable.join(broadcast_if_small(cut_lineage(later)), "id", "left_anti")
    postings = single.select("id", F.explode("marks").alias("gram")) if percent >= PARTS_FROM else sharing(single, percent)
    blocks, pairs = block_pairs(postings)
    members = cut_lineage(fragments(read_blocks(rows, blocks), size))
    units = pairs.join(members.select(F.col("block").alias("left"), "fragment", F.col("members").alias("a")), "left").join(
        members.select(F.col("block").alias("right"), "fragment", F.col("members").alias("b")), ["right", "fragment"])
    families = components(links(partial_overlaps(units), percent))
    return (signed.drop("marks").join(repeated, ["n", "d1", "d2"], "left")
            .withColumn("first", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")))
            .join(families.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its family of near copies: nine tenths of all three-word runs in common."""
    return find_families(read_table(prepare(spark), data_dir, "documents"), size=3, percent=90)

"""Ranked lexical search that stops as soon as no unseen document can enter the result.

Documents are indexed in shards, each holding for every query term the documents
with it. A shard's list of a term is ordered by the term's impact on their scores.
A query reads its lists from the top and looks up each document it meets in all of
them at once, so it knows every position it has seen, not only those it has read.
The best position of a list is the end of its unbroken run of seen positions: no
unseen document scores more there than the next one. The search of a shard ends
when these scores together fall strictly below the k-th result, ties included;
Spark then merges the results of all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.wordhash import ALPHANUMERIC, hash_words
from changeflow.session import cut_lineage, prepare, read_table

TOP = 50

# Postings after which a shard is closed; it may exceed this by those of one chunk of texts.
SHARD_POSTINGS = 2_000_000

# Query terms searched together; more queries are searched in several rounds.
BLOCK_TERMS = 500_000

# Groups in which the results of a query's shards are merged before all of them meet.
MERGE_GROUPS = 64

# A document's length counts half as a constant and half against the mean length.
LENGTH_SHARE = 50


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct terms of each query: ``query`` and ``terms``. Rows that repeat an id make one query."""
    id_type = queries.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), ALPHANUMERIC, lower=True):
                rows = np.repeat(np.arange(len(words.row_starts) - 1), np.diff(words.row_starts)) + words.first_row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(words.hashes.view(np.int64))], ["query", "term"])

    terms = queries.select(id_col, text_col).mapInArrow(split, f"query {id_type}, term long")
    return terms.groupBy("query").agg(F.collect_set("term").alias("terms"))


@dataclass
class Shard:
    """Postings of some documents by term, and within a term by document."""

    lengths: np.ndarray  # terms of each document, repeats included
    starts: np.ndarray  # first posting of each query term
    docs: np.ndarray
    counts: np.ndarray


def build_index(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Shards of all documents with a term, holding the postings of the sorted ``vocabulary``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    size = len(vocabulary)

    def shard(ids: list, lengths: list, postings: list) -> pa.RecordBatch:
        ids, lengths = pa.concat_arrays(ids), np.concatenate(lengths)
        order = np.asarray(pc.array_sort_indices(ids, order="ascending", null_placement="at_start"), dtype=np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        rows, terms, counts = (np.concatenate(column) for column in zip(*postings))
        rows = place[rows]
        by_term = np.lexsort((rows, terms))
        columns = [lengths[order], np.searchsorted(terms[by_term], np.arange(size + 1)), rows[by_term], counts[by_term]]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(ids)], ids.take(pa.array(order))),
             *(pa.ListArray.from_arrays([0, len(c)], pa.array(c.astype(np.int32))) for c in columns)],
            ["ids", "lengths", "starts", "docs", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, postings, held, filled = [], [], [], 0, 0
        for batch in batches:
            for words in hash_words(batch.column(1), ALPHANUMERIC, lower=True):
                n = np.diff(words.row_starts)
                some = np.flatnonzero(n)
                rows = np.repeat(np.cumsum(n > 0) - 1, n)
                at = np.searchsorted(vocabulary, words.hashes)
                known = np.flatnonzero(vocabulary[np.minimum(at, size - 1)] == words.hashes) if size else []
                keys, counts = np.unique(rows[known] * size + at[known], return_counts=True)
                ids.append(batch.column(0).take(pa.array(some + words.first_row)))
                lengths.append(n[some])
                postings.append((keys // max(size, 1) + held, keys % max(size, 1), counts))
                held, filled = held + len(some), filled + len(keys)
                if filled >= SHARD_POSTINGS:
                    yield shard(ids, lengths, postings)
                    ids, lengths, postings, held, filled = [], [], [], 0, 0
        if held:
            yield shard(ids, lengths, postings)

    return docs.select(id_col, text_col).mapInArrow(
        index, f"ids array<{id_type}>, lengths array<int>, starts array<int>, docs array<int>, counts array<int>")


def impacts(shard: Shard, weights: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Score that each posting adds to its document: the term's weight, damped by repeats and document length."""
    length = 100 - LENGTH_SHARE + (LENGTH_SHARE * shard.lengths * documents) // words
    terms = np.repeat(np.arange(len(weights)), np.diff(shard.starts))
    return weights[terms] * ((1_000_000_000 * shard.counts) // (1000 * shard.counts + 20 * length[shard.docs]))


class ImpactLists:
    """The lists of a shard with sorted access by impact and direct access by document."""

    def __init__(self, shard: Shard, impact: np.ndarray):
        terms = np.repeat(np.arange(len(shard.starts) - 1), np.diff(shard.starts))
        self.size, self.starts, self.impact = len(shard.lengths), shard.starts, impact
        self.keys = terms * self.size + shard.docs
        self.order = np.lexsort((-impact, terms))
        self.docs, self.sorted_impact = shard.docs[self.order], impact[self.order]
        self.position = np.empty(len(impact), np.int64)
        self.position[self.order] = np.arange(len(impact))

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 and their scores; on ties the first documents."""
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        best, ends = self.starts[terms].copy(), self.starts[terms + 1]
        seen = np.zeros(len(self.keys), dtype=bool)
        docs, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), k
        while len(terms):
            read = [self.docs[at:min(at + depth, end)] for at, end in zip(best, ends)]
            new = np.setdiff1d(np.concatenate(read), docs)
            wanted = terms[:, None] * self.size + new
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            seen[self.position[at[found]]] = True
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, np.where(found, self.impact[at], 0).sum(axis=0)])
            for i, end in enumerate(ends):
                run = seen[best[i]:end]
                best[i] = end if run.all() else best[i] + np.argmin(run)
            open_lists = best < ends
            bound = self.sorted_impact[best[open_lists]].sum()
            if bound == 0 or len(docs) >= k and bound < np.partition(scores, -k)[-k]:
                break
            depth *= 2
        top = np.lexsort((docs, -scores))[:k]
        top = top[scores[top] > 0]
        return docs[top], scores[top]


def search_shards(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int,
                  k: int) -> DataFrame:
    """The best ``k`` documents of each shard for each query, given as its terms: ``query``, ``id`` and ``score``."""
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, *columns = (batch.column(c)[row].values for c in range(5))
                shard = Shard(*(np.asarray(c, dtype=np.int64) for c in columns))
                lists = ImpactLists(shard, impacts(shard, weights, documents, words))
                for number, terms in enumerate(queries):
                    docs, scores = lists.search(terms, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(docs), number)), ids.take(pa.array(docs)), pa.array(scores)],
                        ["number", "id", "score"])

    return index.mapInArrow(run, f"number long, id {id_type}, score long")


def best(results: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` highest scores of each group with their ``rank``, on ties the smallest ids."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: the query's id, ``rank``, the document's id and ``score``.

    Only documents with a score above 0 are ranked; ties go to the smaller id. A
    null or empty text has no terms: such a document is never found and such a
    query finds nothing. Rows that repeat a document's id are ranked each; rows
    that repeat a query's id make one query. Long texts are read whole. Further
    columns are ignored; an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    terms = cut_lineage(query_terms(queries, query_id, query_text))
    blocks = (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = None
    for block in range(blocks):
        asked = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        sets = [np.sort(np.array(row["terms"], dtype=np.int64).view(np.uint64)) for row in asked]
        vocabulary = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        index = cut_lineage(build_index(docs, vocabulary, id_col, text_col))
        totals = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)))
        documents, words = (value or 0 for value in totals.first())
        holding = np.zeros(len(vocabulary), np.int64)
        frequency = F.expr("transform(sequence(1, size(starts) - 1), i -> starts[i] - starts[i - 1])")
        counted = index.where("size(starts) > 1").select(F.posexplode(frequency).alias("term", "n"))
        for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():
            holding[row["term"]] = row["n"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        results = search_shards(index, [np.searchsorted(vocabulary, s) for s in sets], weights, documents, words, k)
        results = results.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS)))
        results = best(best(results, k, "number", "part"), k, "number")
        names = spark.createDataFrame([(i, row["query"]) for i, row in enumerate(asked)],
                                      f"number long, query {terms.schema['query'].dataType.simpleString()}")
        named = results.join(F.broadcast(names), "number").select(
            F.col("query").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
        found = named if found is None else found.unionByName(named)
    return found


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(prepare(spark), data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from changeflow.llm import ranking
from changeflow.llm.ranking import rank_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    """Scores of all pairs, by the formula alone."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    n_docs, n_words = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(w for _, bag in bags for w in bag)
    asked = {}
    for i, text in queries:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for query, words in asked.items():
        scored = []
        for i, bag in bags:
            m = 50 + (50 * sum(bag.values()) * n_docs) // n_words
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                                * (1_000_000_000 * bag[w] // (1000 * bag[w] + 20 * m)) for w in words if w in bag), i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


def check(spark, docs, queries, k):
    d = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    q = spark.createDataFrame([(i, t, 7) for i, t in queries], "item_id string, text string, rank int")
    got = sorted(tuple(r) for r in rank_documents(d, q, k).collect())
    assert got == expected(docs, queries, k)


@pytest.mark.parametrize("shard, block", [(2_000_000, 500_000), (60, 60)])
def test_equals_scoring_all(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    monkeypatch.setattr("changeflow.llm.wordhash.CHUNK_BYTES", 400)
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "Été", "É", "a1", "42", "x_y", "naïve", "日本", "rare", "-"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))) for i in range(300)]
    docs += [(1000 + i, "the same copy of w1 w2") for i in range(40)]  # ties
    docs += [(7, "rare w3"), (7, "w3"), (2000, None), (2001, ""), (2002, "--- !"), (2003, "the w5 " * 20_000)]
    queries = [(f"q{i}", " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(25)]
    queries += [("none", None), ("blank", " "), ("unknown", "zzz"), ("twice", "w1"), ("twice", "w2 w2"), ("copy", "the same copy")]
    check(spark, docs, queries, 10)


def test_empty_tables(spark):
    check(spark, [], [("q", "a b")], 5)
    check(spark, [(1, "a b")], [], 5)


def test_search_stops_before_the_end_of_its_lists():
    """Only the best documents are looked up when their scores stand out."""
    import numpy as np

    size = 5000
    impact = np.concatenate([np.r_[np.full(20, 1000), np.ones(size - 20, int)]] * 2)
    docs = np.tile(np.arange(size), 2)
    lists = ranking.ImpactLists(ranking.Shard(np.ones(size, int), np.array([0, size, 2 * size]), docs, docs), impact)
    lists.docs[100:size] = lists.docs[size + 100:] = -1  # documents behind these places would change the result
    found, scores = lists.search(np.array([0, 1]), 10)
    assert found.tolist() == list(range(10)) and set(scores) == {2000}

"""Families of near copies compared with links between all pairs."""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
import pytest

from changeflow.llm import near_copies
from changeflow.llm.components import components
from changeflow.llm.near_copies import find_families


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    family = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and family[i] != family[j]:
                low, high = sorted((family[i], family[j]))
                family = [low if f == high else f for f in family]
    return {(i, len(s), family[i]) for i, s in enumerate(sets)}


def check(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)
    assert {tuple(r) for r in find_families(docs, size=size, percent=percent).collect()} == expected(texts, size, percent)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_families(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(4000)]
    texts = [None, "", " \n", "a", "A", "a b", "a  b", "a b c", "x " * 5000, "x " * 7000]
    boiler = " ".join(rng.choices(words, k=25))
    for n in (8, 30, 60, 100, 200):
        for _ in range(6):
            base = rng.choices(words, k=n)
            for _ in range(rng.randrange(1, 9)):
                copy = list(base)
                for _ in range(rng.randrange(1 + n // 25)):
                    copy[rng.randrange(n)] = rng.choice(words)
                texts.append(" ".join(copy) + (" " + boiler if rng.random() < 0.3 else ""))
    base = rng.choices(words, k=120)
    for _ in range(300):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    check(spark, texts, size, percent)


def test_common_shingles_alone_do_not_lead_to_comparisons(spark, monkeypatch):
    # Made-up texts of few words: each of their shingles is in many of them.
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijkl", k=120)) for _ in range(300)]
    texts += [t + " z" for t in texts[:5]]
    compared, cut = [], near_copies.fragments
    monkeypatch.setattr(near_copies, "fragments", lambda docs, size: compared.append(docs.count()) or cut(docs, size))
    check(spark, texts, 3, 90)
    assert 10 <= compared[0] < 30


@pytest.mark.parametrize("reads", [0, 100])
def test_documents_to_compare_beyond_one_broadcast(spark, monkeypatch, reads):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(20)]
    monkeypatch.setattr(near_copies, "READS", reads)
    monkeypatch.setattr(near_copies, "broadcast_parts", partial(near_copies.broadcast_parts, limit=500))
    check(spark, texts + [t + " z" for t in texts], 3, 90)


@pytest.mark.parametrize("percent", [90, 93, 99, 100])
def test_sets_that_are_alike_have_a_part_in_common(percent):
    rng = np.random.default_rng(percent)

    def digests(grams):
        return set(near_copies.part_digests(grams, near_copies.mix(grams.view(np.uint64)), percent).tolist())

    for n in [*range(1, 130), 500, 3000]:
        whole = np.unique(rng.integers(0, near_copies.TOP, n))
        most = n * (100 - percent) // 100
        # Evenly spread gaps touch as many parts as they can.
        fewer = np.delete(whole, np.linspace(0, n - 1, most).astype(int))
        assert digests(whole) & digests(fewer)
        swapped = n * (100 - percent) // (100 + percent)
        places = np.linspace(0, n - 1, 2 * swapped).astype(int)
        assert digests(np.delete(whole, places[::2])) & digests(np.delete(whole, places[1::2]))


def test_empty_table_and_missing_ids(spark):
    assert find_families(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, find_families(docs).collect()), key=str)
    assert got == [(2, 1, 2), (2, 1, 2), (3, 1, 2), (None, 1, None)]


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (950, 950)], "a long, b long")
    got = {tuple(r) for r in components(edges).collect()}
    assert got == {(i, 0) for i in range(1, 200)} | {(901, 900)}

"""Repeated passages compared with a search of every window, and the automaton with plain substrings."""

from __future__ import annotations

import random
import re

from changeflow.llm.shared_passages import WINDOW, SuffixAutomaton, remove_repeats


def expected(docs):
    first = {}
    split = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in docs}
    for i in sorted(split):
        for p in range(len(split[i]) - WINDOW + 1):
            first.setdefault(tuple(split[i][p:p + WINDOW]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for p in range(len(words) - WINDOW + 1):
            if first[tuple(words[p:p + WINDOW])] < i:
                gone.update(range(p, p + WINDOW))
        out[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    return out


def check(spark, docs):
    rows = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id long, text string, words int").repartition(5)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(rows).collect()} == expected(docs)


def test_passages(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)] + ["é", "É", "a b"]
    pool = [rng.choices(words, k=n) for n in (49, 50, 51, 60, 120, 300)] + [["x"] * 70, ["a", "b"] * 60]
    docs = []
    for i in range(250):
        parts = rng.choices(words, k=rng.randrange(30))
        for _ in range(rng.randrange(3)):
            source = rng.choice(pool)
            start = rng.randrange(len(source) // 4)
            parts += source[start:] + rng.choices(words, k=rng.randrange(20))
        docs.append((i * 3, rng.choice([" ", "\n", " \t"]).join(parts)))
    docs += [(5000 + i, docs[i][1]) for i in range(0, 60, 2)]
    docs += [(7000, None), (7001, ""), (7002, " "), (7003, "y " * 30_000), (7004, "y " * 50), (7005, "z " * 49), (7006, "z " * 49)]
    rng.shuffle(docs)
    check(spark, docs)


def test_empty_table(spark):
    check(spark, [])


def test_automaton_matches_longest_runs():
    rng = random.Random(6)
    for _ in range(200):
        texts = [rng.choices(range(3), k=rng.randrange(12)) for _ in range(3)]
        runs = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        query = rng.choices(range(3), k=15)
        found = SuffixAutomaton(texts).matched(query, 2)
        covered = {p for a, b in found for p in range(a, b)}
        assert all(tuple(query[a:b]) in runs for a, b in found)
        assert covered == {p for a in range(14) if tuple(query[a:a + 2]) in runs for p in (a, a + 1)}

"""Runs and collapsed texts equal those found by trying every period at every place."""

from __future__ import annotations

import random

import pytest

from changeflow.llm.periodic_runs import collapse_runs


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[:len(words) - p])


def expected(text):
    words, runs = (text or "").encode().split(), []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q) and smallest_period(words[start:end + q]) == q:
                runs.append((start, q, length))
            start = end + 1
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return sorted(runs), b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, runs string, start int")
    got = collapse_runs(docs).collect()
    assert sorted((r.doc_id or -1, [tuple(run) for run in r.runs], r.collapsed) for r in got) == sorted(
        (i or -1, *expected(t)) for i, t in texts)


@pytest.fixture(params=[1 << 19, 200])
def chunk_bytes(request, monkeypatch):
    monkeypatch.setattr("changeflow.llm.wordhash.CHUNK_BYTES", request.param)


def repeated(rng, words, period, length):
    unit = rng.choices(words, k=period)
    return [unit[i % period] for i in range(length)]


def test_random_texts(spark, chunk_bytes):
    rng, texts = random.Random(2), []
    for i in range(400):
        words = ["a", "b", "é", "d"][:rng.randrange(1, 5)] + (["x", "yy", "zzz"] if i % 2 else [])
        parts = []
        for _ in range(rng.randrange(4)):
            parts += rng.choices(words, k=rng.randrange(6))
            parts += repeated(rng, words, rng.randrange(1, 9), rng.randrange(60))
        texts.append((i, rng.choice([" ", "\n", " \t "]).join(parts)))
    check(spark, texts)


def test_odd_texts(spark):
    rng = random.Random(4)
    texts = [(1, None), (2, ""), (3, " \n "), (4, "a a a a a"), (5, "a a a a a a"), (6, "a a " * 7), (None, "b " * 9),
             (7, "a b " * 5), (7, "c d e " * 4), (7, "a b " * 5), (8, " ".join(repeated(rng, [f"w{i}" for i in range(500)], 97, 700)))]
    check(spark, texts)
    check(spark, [])


def test_long_texts(spark):
    """One word repeated, and a long period in a text of many words."""
    rng = random.Random(9)
    other = [f"w{i}" for i in rng.choices(range(10**6), k=30_000)]
    unit = [f"u{i}" for i in range(7001)]
    docs = spark.createDataFrame([(1, "a " * 300_000), (2, " ".join([*other, *unit * 5, *other]))], "doc_id long, text string")
    one, two = sorted(collapse_runs(docs).collect())
    assert (one.runs, one.collapsed) == ([(0, 1, 300_000)], "a")
    assert (two.runs, two.collapsed) == ([(30_000, 7001, 35_005)], " ".join([*other, *unit, *other]))

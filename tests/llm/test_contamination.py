"""Benchmark matches compared with a brute-force search of every window."""

from __future__ import annotations

import random
import re

from changeflow.llm.contamination import item_marks, mark_contaminated


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            for q in range(len(v) - n + 1 if v else 0):
                for p in range(len(w) - n + 1):
                    if w[p:p + n] == v[q:q + n]:
                        hit.update(range(p, p + n))
                        found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(out)


def check(spark, docs, items):
    d = spark.createDataFrame([(i, t, "m", 1) for i, t in docs], "doc_id long, text string, mark string, n int")
    b = spark.createDataFrame([(i, t, "w") for i, t in items], "item_id long, text string, words string")
    assert sorted(map(tuple, mark_contaminated(d, b).collect())) == expected(docs, items)


def test_random_passages(spark):
    rng = random.Random(3)
    pool = ["a", "b", "The", "été", "É", "x1", "zz"]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([0, 1, 3, 5, 9, 10, 11, 12, 30])))) for i in range(25)]
    docs = []
    for i in range(120):
        parts = rng.choices(pool, k=rng.randrange(25))
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            start = rng.randrange(len(source) + 1)
            parts += source[start:start + rng.randrange(6, 16)] + rng.choices(pool, k=4)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts)))
    check(spark, docs, items)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    items = [(1, passage), (2, passage.upper()), (10, None), (11, ""), (12, "the the the the the the the the the the the")]
    docs = [(1, None), (2, ""), (3, "..."), (4, passage), (5, "x " * 30_000 + passage + " y" * 30_000), (6, "the " * 40)]
    check(spark, docs, items)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b c")])
    check(spark, [(1, "a b c")], [])


def test_long_items_carry_only_words_near_their_fingerprints(spark):
    rng = random.Random(8)
    item = [f"w{rng.randrange(300)}" for _ in range(4000)]
    docs = [(i, " ".join(["x", *item[at:at + 9 + i % 3], "y"])) for i, at in enumerate(range(0, 3990, 399))]
    check(spark, docs, [(1, " ".join(item)), (2, "w1 w2")])
    marks = item_marks(spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert marks.selectExpr("max(size(item_words))").first()[0] == 16

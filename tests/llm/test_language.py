"""Languages told apart on held-out texts, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from changeflow.llm.language import PART_CHARS, gram_counts, identify, learn_profiles

WORDS = {
    "en": "the of and that with from this have which there would about their other into could".split(),
    "de": "der die und nicht mit auch sich werden einen nach über können durch zwischen für größe".split(),
    "fr": "les des est dans pour que une avec sont être très après même où français années".split(),
}


def sample(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    train = [(i, sample(rng, lang, 40), lang) for i, lang in enumerate(list(WORDS) * 20)]
    train += [(900, None, "en"), (901, "text", None), (None, "der und", "de")]
    profiles = learn_profiles(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert set(profiles) == set(WORDS)
    tests = [(i, sample(rng, lang, 12), lang) for i, lang in enumerate(list(WORDS) * 30)]
    docs = spark.createDataFrame(tests, "doc_id long, text string, score string")
    rows = identify(docs, profiles).collect()
    langs = {i: lang for i, _, lang in tests}
    assert len(rows) == len(tests) and sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(tests)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x"), (5, "the " * 400_000)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify(docs, {"en": gram_counts("the of and")[0]}).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0), {}).collect() == []


def test_long_texts_are_counted_whole():
    text = "ab " * (PART_CHARS // 2)
    grams, counts = gram_counts(text)
    single = dict(zip(*map(np.ndarray.tolist, (grams, counts))))
    assert single[ord("a")] == PART_CHARS // 2


def test_sample_is_the_first_by_hash_of_each_language(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 50 = 0, 'de', 'en') AS lang", "repeat(chr(97 + id % 26), 3) AS text")
    got = learn_profiles(rows, per_language=40)
    first = rows.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id)) AS n").where("n <= 40").drop("n")
    expected = learn_profiles(first, per_language=3000)
    assert {k: v.tolist() for k, v in got.items()} == {k: v.tolist() for k, v in expected.items()}

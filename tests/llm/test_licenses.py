"""Licence phrases compared with a plain search, and notices with errors."""

from __future__ import annotations

import random
import re
import time

from changeflow.llm.licenses import NOTICES, PHRASES, NoticeSearch, find_licenses


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases(spark):
    rng = random.Random(4)
    parts = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "É", "x", "under the mit license",
             "Apache License, Version 2.0", "CC-BY-NC"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
    texts += [None, "", "...", "cc by", "nc", "word " * 200_000 + "cc by nc", "x" * 700_000]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, phrases string")
    got = {r.doc_id: (r.n_words, sorted(map(tuple, r.phrases))) for r in find_licenses(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert find_licenses(docs.limit(0)).collect() == []


def test_notices_with_errors(spark):
    texts = ["Relaesed under the MIT Licence.", "Licensed under the GNU General Public License, version 3.",
             "It was released under a tree by the sea.", "licensed undr the apache license, version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.notices for r in find_licenses(docs).collect()}
    assert [[n.label for n in rows[i]] for i in range(4)] == [["mit"], ["gpl-3"], [], ["apache-2"]]
    assert rows[1][0].likeness == 1 and 0.8 < rows[0][0].likeness < 1


def test_misspelt_notice_next_to_an_exact_copy():
    exact, misspelt = "released under the mit license", "relaesed under the mit license"
    found = NoticeSearch(NOTICES).find(" ".join([misspelt, exact, misspelt, misspelt]) + " ")
    assert [(a, b) for a, b, _, _ in found] == [(31 * i, 31 * i + 30) for i in range(4)]
    assert [likeness == 1 for _, _, _, likeness in found] == [False, True, False, False]


def test_long_lists_of_notices():
    text = "licensed under the mozila public license " * 5000
    begun = time.monotonic()
    assert len(NoticeSearch(NOTICES).find(text)) == 5000
    assert time.monotonic() - begun < 30

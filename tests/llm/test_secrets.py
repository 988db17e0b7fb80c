"""Secrets found through the trigram index equal a full scan; all credentials are made up for the test."""

from __future__ import annotations

import random
import re

from changeflow.llm.secrets import RULES, find_secrets, trigram_query


def expected(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_equals_full_scan(spark):
    rng = random.Random(2)
    parts = ["password", "PassWd", "secret=", "token", "api", "_", "key", ":", "=", " ", '"', "'", "abc", "abcdef/12", "AKIA",
             "ABCDEFGH01234567", "deadbeef" * 3, "a1", "é", "ſecret", "-----BEGIN ", "RSA PRIVATE KEY-----", "ghp_", "x" * 36,
             "xoxb-", "0123456789", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(900)]
    texts += [None, "", "f" * 200_000, "x " * 100_000 + "token = abcdef", "to", "ken=abcdefgh"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert find_secrets(docs.limit(0)).collect() == []


def test_queries():
    assert trigram_query("abcd") == ("and", ("abc", "bcd"))
    assert trigram_query("(abc|xyz)[0-9]+") == ("or", ("abc", "xyz"))
    assert trigram_query("[0-9a-f]{24,}") is None
    assert trigram_query("(abc)?x+") is None

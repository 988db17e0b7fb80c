"""Exact copies compared with a plain Python version on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from changeflow.llm.exact_copies import mark_copies

SCHEMA = "doc_id long, text string, id string, body string, n long"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted((doc_id, min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for doc_id in ids)


def test_groups_and_winners(spark):
    texts = ["a b", "a  b", "a\tb", "a b ", "", None, " ", "A b", "é x", "é x", "x" * 200_000, "x" * 200_000, "a\n\n b"]
    rows = [(i * 7 % 13, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, mark_copies(docs).collect())) == expected(rows)


def test_large_group_over_many_tasks(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    assert sorted(map(tuple, mark_copies(docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_null_id_loses_to_any_other(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.kept) for r in mark_copies(docs).collect()}
    assert got == {(None, 5, False), (5, 5, True), (None, None, True)}

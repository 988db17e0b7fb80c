"""The pipeline drops what each stage should and packs the rest."""

from __future__ import annotations

import random
import re

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_planted_documents(spark, tmp_path):
    rng = random.Random(9)
    words = [a + b for a in ("ba", "ne", "ti", "ro", "su", "lam") for b in ("ka", "vo", "din", "rel", "mis", "os", "u")]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    item = text(30)
    rows = [(i, text(80)) for i in range(40)]
    near = rows[3][1].split()
    near[40] = "changed"
    rows += [(100, rows[0][1]), (101, rows[0][1].replace(" ", "  ")), (102, " ".join(near)), (103, text(30) + " " + item),
             (104, None), (105, ""), (106, "12 34 !"), (5, rows[5][1])]
    docs = [(i, t, "xx", "made up", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == list(range(40))


def test_documents_without_labels_are_kept(spark):
    texts = ["some words", "größe", "12 34 !", "", None, "語"]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label, "made up", 1) for i, t in enumerate(texts)], SCHEMA)
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def test_only_wanted_languages_are_kept(spark):
    texts = [("the of and with that", "en"), ("der und nicht mit auch", "de"), ("the with and", None), ("", "en")]
    docs = spark.createDataFrame([(i, t, label, "made up", 1) for i, (t, label) in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "", ["en"])
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_repeated_id_keeps_its_other_text(spark):
    rows = [(1, "one text"), (2, "one  text"), (2, "another"), (3, None), (4, " "), (5, None)]
    docs = spark.createDataFrame([(i, t, None, "made up", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "one text"), (2, "another"), (3, ""), (4, " ")]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_texts_are_shuffled_once_to_drop_copies_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"hashpartitioning\(doc_id#\d+L?, (copy_sha256#\d+, )?text#", plan)
    assert sorted(map(tuple, kept.collect())) == [(1, "a b"), (3, "c")]

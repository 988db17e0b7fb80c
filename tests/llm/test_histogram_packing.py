"""Sequences hold every token once, without gaps or padding, and cut few documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeflow.llm.histogram_packing import END_ID, combinations, make_plan, nonnegative_least_squares, pack_by_histogram

hypothesis = pytest.importorskip("hypothesis")
integers = hypothesis.strategies.integers


def check_sequences(pieces, capacity):
    """Pieces as (sequence, offset, length)."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= capacity and ends[-1].bit_count() == 1


@hypothesis.settings(max_examples=60, deadline=None)
@hypothesis.given(hypothesis.strategies.dictionaries(integers(1, 256), integers(1, 90), max_size=60))
def test_plan_leaves_no_padding(counts):
    plan, pieces, line = make_plan(counts, 256), [], 0
    ranks = defaultdict(set)
    for length, first, last, address, step in plan.slots():
        for i in range(last - first):
            at = address + i * step
            start = max([at - at % 256, *(e for e in plan.edges if e <= at)])
            pieces.append((start, at - start, length))
            assert first + i not in ranks[length]
            ranks[length].add(first + i)
    for length, n in counts.items():
        assert ranks[length] == set(range(len(ranks[length]))) and len(ranks[length]) <= n
        for _ in range(n - len(ranks[length])):
            parts = list(plan.cut(line, length))
            pieces += [(sequence, offset, piece) for piece, sequence, offset in parts]
            line += length
    check_sequences(pieces, 256)


def test_most_documents_stay_whole():
    rng = random.Random(1)
    counts = Counter(min(4096, int(rng.lognormvariate(6.3, 1.1)) + 1) for _ in range(20_000))
    whole = sum(last - first for _, first, last, _, _ in make_plan(counts).slots())
    assert whole > 0.9 * sum(counts.values())


def test_least_squares_without_negative_values():
    rng = np.random.default_rng(5)
    for _ in range(20):
        a = rng.integers(0, 3, (8, 20)).astype(float)
        b = a @ np.maximum(rng.normal(size=20), 0) + rng.normal(size=8)
        x = nonnegative_least_squares(a, b)
        gradient = a.T @ (a @ x - b)
        assert (x >= 0).all() and (gradient > -1e-4 * max(b.max(), 1)).all() and abs(gradient[x > 0]).max(initial=0) < 1e-6


def test_combinations_fill_the_window():
    assert sorted(combinations(np.array([1, 2, 3, 5, 6]), 6)) == [(1, 2, 3), (1, 5), (2, 2, 2), (3, 3), (6,)]


@pytest.mark.parametrize("capacity", [4096, 256])
def test_pieces_match_tokenizer(spark, capacity):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(file)
    rng = random.Random(5)
    words = ["The", "été", "ét", "it's", "  ", "\n", " x", "\x1c", "42", "<|endoftext|>", "a<|startoftext|>b", "Ünï", "ΑΣ", "😀", "x_y", "don't",
             "ÉTÉ,", "e\u0301t", "\u212a", "straße!?", "ab).", "x&&&", "a--b", "Großübung", "÷", "İ", "½x"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(120)]
    texts += [None, "", "word " * 9000, "a" * 3000, " ", "same text", "same text", "same text"]
    ids = [i if i < len(texts) - 2 else len(texts) - 3 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in zip(ids, texts)], "doc_id long, text string, length int")
    rows = pack_by_histogram(docs, file, capacity=capacity).collect()
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], capacity)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for i, text in dict(zip(ids, texts)).items():
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], dtype="<u4")
        pieces, copies = by_doc[i], ids.count(i)
        assert Counter(place for r in pieces for place in range(r.start, r.start + r.length)) == dict.fromkeys(
            range(len(tokens)), copies)
        for r in pieces:
            assert r.doc_tokens == len(tokens)
            assert r.ids_crc32 == zlib.crc32(tokens[r.start:r.start + r.length].tobytes())


def test_empty_table(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_by_histogram(spark.createDataFrame([], "doc_id long, text string"), file).collect() == []

"""Packed sequences hold every token once, without gaps, and waste little."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeflow.llm.packing import CAPACITY, END_ID, default_ranks_file, pack, plan_slots

hypothesis = pytest.importorskip("hypothesis")


def sequences(slots):
    """Pieces of each planned sequence as (offset, length)."""
    out = defaultdict(list)
    for length, lo, hi, each, first, offset in slots:
        for i in range(hi - lo):
            out[first + i // each].append((offset + i % each * length, length))
    return out


@hypothesis.settings(max_examples=150, deadline=None)
@hypothesis.given(hypothesis.strategies.dictionaries(hypothesis.strategies.integers(1, 64),
                                                     hypothesis.strategies.integers(1, 60), max_size=40))
def test_plan_places_every_piece_without_gaps(counts):
    plan = sequences(plan_slots(counts, 64))
    assert Counter(length for pieces in plan.values() for _, length in pieces) == Counter(counts)
    for pieces in plan.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    tokens = sum(k * n for k, n in counts.items())
    assert len(plan) <= 1.5 * tokens / 64 + sum(n for k, n in counts.items() if 2 * k > 64) + 1


def test_pack_matches_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(default_ranks_file()), "byte_bpe_50k.json"))
    rng = random.Random(5)
    words = ["the", "été", "it's", "  ", "\n", "\n\n ", "42", "<|endoftext|>", "Ünï", "😀", "x_y", "...", " ", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)]
    texts += [None, "", "word " * 5000, "a" * 3000, " ", "tail  ", "same", "same", " " * 1_000_000 + "x"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs, default_ranks_file()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], dtype="<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(ids)
        assert all(r.length == CAPACITY for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for pieces in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= CAPACITY


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_ranks_file()).collect() == []

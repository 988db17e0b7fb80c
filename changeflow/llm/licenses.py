"""Licence notices in texts: exact phrases, and short notices with small errors.

A notice that is allowed some errors is cut into one piece more than that, so one
piece of any tolerable copy is intact. An automaton finds the intact pieces; only
the text around them is compared with the whole notice, edits counted.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.wordhash import ALPHANUMERIC, Words, hash_word, hash_words
from changeflow.session import prepare, read_table

# Phrases whose words must stand in a text as they are, and the licence that each means.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices that may be misspelt, and the licence that each means.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the creative commons attribution license": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
}

# Errors allowed in a notice: one for so many of its characters.
CHARS_PER_ERROR = 10


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    errors: int

    def pieces(self) -> list[tuple[int, str]]:
        """The notice in ``errors + 1`` pieces, each with its place."""
        edges = np.linspace(0, len(self.text), self.errors + 2).astype(int)
        return [(int(a), self.text[a:b]) for a, b in zip(edges, edges[1:])]

    def may_occur(self, text: str) -> bool:
        """Whether a text holds enough pairs of neighbouring letters of the notice; an error destroys two at most."""
        pairs = set(zip(text, text[1:]))
        return sum(pair not in pairs for pair in zip(self.text, self.text[1:])) <= 2 * self.errors


class NoticeSearch:
    """Finds notices in normalised text, words in lower case with one space between them."""

    def __init__(self, notices: dict[str, str]) -> None:
        import ahocorasick
        import regex

        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        seeds: dict[str, list] = {}
        for text, label in notices.items():
            notice = Notice(text, label, len(text) // CHARS_PER_ERROR)
            self.patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={notice.errors}}}")
            for place, piece in notice.pieces():
                seeds.setdefault(piece, []).append((place, notice))
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, label and likeness (1 for an exact copy) of each notice; of overlapping ones the likeliest."""
        # Pieces of one copy agree on where it starts, give or take the errors before them.
        places = {(last + 1 - length - place, notice) for last, (length, uses) in self.seeds.iter(text) for place, notice in uses}
        found = set()
        for start, notice in places:
            if start >= 0 and text.startswith(notice.text, start):
                found.add((start, start + len(notice.text), notice.label, 1.0))
                continue
            low = max(0, start - notice.errors)
            near = text[low:start + len(notice.text) + notice.errors]
            if notice.may_occur(near) and (m := self.patterns[notice].search(near)):
                found.add((low + m.start(), low + m.end(), notice.label, 1 - sum(m.fuzzy_counts) / len(notice.text)))
        kept: list[tuple[int, int, str, float]] = []
        for one in sorted(found, key=lambda f: (-f[3], f)):
            at = bisect(kept, one)
            if (at == 0 or kept[at - 1][1] <= one[0]) and (at == len(kept) or one[1] <= kept[at][0]):
                kept.insert(at, one)
        return kept


def phrase_places(words: Words, phrases: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """First words of each phrase, given as word hashes, that lie within one row."""
    out = {}
    ends = words.row_starts[1:]
    for phrase, hashes in phrases.items():
        at = np.flatnonzero(words.hashes == np.uint64(hashes[0]))
        at = at[at + len(hashes) <= ends[np.searchsorted(ends, at, side="right")]]
        for i, h in enumerate(hashes):
            at = at[words.hashes[at + i] == np.uint64(h)]
        out[phrase] = at
    return out


def normalised(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words of a chunk with a space after each, and where each row begins."""
    keep = np.zeros(len(words.text) + 1, dtype=np.int8)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, words.ends, -1)
    inside = np.cumsum(keep[:-1]).astype(bool)
    sizes = words.ends - words.starts + 1
    out = np.full(int(sizes.sum()), 0x20, dtype=np.uint8)
    first = np.concatenate([[0], np.cumsum(sizes)])
    letters = np.ones(len(out), dtype=bool)
    letters[first[1:] - 1] = False
    out[letters] = words.text[inside]
    return out, first[words.row_starts]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence phrases and notices.

    Columns: the id, ``n_words``; ``phrases``, each with its first ``word`` and
    ``label``; and ``notices``, each with ``start`` and ``end`` in the normalised
    text (lower-case words with one space between), ``label`` and ``likeness``. A
    null or empty text has none; a long one is searched whole, in time that grows
    with its length. Rows that repeat an id are searched each.
    Further columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    phrase = pa.struct([("word", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("likeness", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = {p: [hash_word(w) for w in p.split()] for p in PHRASES}
        fuzzy = NoticeSearch(NOTICES)
        for batch in batches:
            counts, places, notices = [], [[] for _ in range(batch.num_rows)], []
            for words in hash_words(batch.column(1), ALPHANUMERIC, lower=True):
                for name, at in phrase_places(words, phrases).items():
                    for i in at:
                        row = int(np.searchsorted(words.row_starts, i, side="right")) - 1
                        places[words.first_row + row].append({"word": int(i - words.row_starts[row]), "label": PHRASES[name]})
                counts.append(np.diff(words.row_starts))
                text, bounds = normalised(words)
                for a, b in zip(bounds, bounds[1:]):
                    found = fuzzy.find(text[a:b].tobytes().decode("utf-8", "replace"))
                    notices.append([dict(zip(("start", "end", "label", "likeness"), f)) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array(places, pa.list_(phrase)), pa.array(notices, pa.list_(notice))],
                ["id", "n_words", "phrases", "notices"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        search, f"id {id_type}, n_words long, phrases array<struct<word: long, label: string>>, "
                "notices array<struct<start: long, end: long, label: string, likeness: double>>"
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of every document, and the licences that exact or misspelt notices name."""
    found = find_licenses(read_table(prepare(spark), data_dir, "documents"))
    labels = "array_join(array_sort(array_distinct({})), ',')"
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.expr(labels.format("phrases.label")).alias("base_labels"),
        F.expr(labels.format("concat(phrases.label, notices.label)")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"))

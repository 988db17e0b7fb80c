"""Removing passages that an earlier document already has.

Passages are compared by suffix automata. An automaton of all documents would fit
nowhere, so the references are cut to what repeats: windows of words that share
their least hash with another document are candidates, and of equal windows only
the one in the earliest document is a reference. The reference passages of each
document make one automaton; it is sent to every group of other documents'
candidate passages, which run through it word by word. Where the longest match so
far reaches the window length, the matched span is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import broadcast_if_small
from changeflow.llm.wordhash import Words, gram_hashes, hash_words, mix
from changeflow.session import cut_lineage, prepare, read_table

# Words of a window, and of the runs whose least hash stands for a window.
WINDOW, GRAM = 50, 20

# Windows of candidate passages that meet one copy of an automaton.
GROUP_WINDOWS = 100_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def least_hashes(words: Words) -> np.ndarray:
    """For each word, the least run hash of the window that starts there, if the text is long enough."""
    least, width, target = gram_hashes(words.hashes, GRAM) >> np.uint64(1), 1, WINDOW - GRAM + 1
    while width < target and len(least):
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least.astype(np.int64)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the window that starts at each word."""
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(WINDOW - 1, _ODD)]))
    total = np.zeros(max(0, len(words) - WINDOW + 1), dtype=np.uint64)
    for i, power in enumerate(powers):
        total += words[i:i + len(total)] * power
    return mix(total).view(np.int64)


def scan(docs: DataFrame) -> DataFrame:
    """Per document (``id``, ``text``): word count ``n``, digests ``d1``, ``d2`` and distinct ``marks`` of its windows."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, marks = [], []
            for words in hash_words(batch.column(1)):
                least = least_hashes(words)
                for _, start, end in words.rows():
                    placed = mix(words.hashes[start:end] + np.arange(end - start, dtype=np.uint64) * _ODD)
                    digests.append((end - start, placed.sum(dtype=np.uint64), mix(placed).sum(dtype=np.uint64)))
                    marks.append(np.unique(least[start:end - WINDOW + 1]) if end - start >= WINDOW else least[:0])
            n, d1, d2 = (np.array([d[i] for d in digests], np.uint64).view(np.int64) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(d1), pa.array(d2), pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, marks)]), pa.int32()), np.concatenate([*marks, np.zeros(0, np.int64)]))],
                ["id", "n", "d1", "d2", "marks"])

    return docs.mapInArrow(sign, "id long, n long, d1 long, d2 long, marks array<long>")


def candidate_runs(docs: DataFrame) -> DataFrame:
    """Runs of windows with the given marks in each document (``id``, ``marks``, ``text``).

    Each has its first word ``offset`` and its ``words``.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, offsets, runs = [], [], []
            for words in hash_words(batch.column(2)):
                least = least_hashes(words)
                for row, start, end in words.rows():
                    own = words.hashes[start:end]
                    hit = np.flatnonzero(np.isin(least[start:end - WINDOW + 1], batch.column(1)[row].values.to_numpy()))
                    for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
                        taken.append(row)
                        offsets.append(int(run[0]))
                        runs.append(own[run[0]:run[-1] + WINDOW].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(taken, pa.int64())), pa.array(offsets, pa.int64()),
                 pa.array(runs, pa.list_(pa.int64()))], ["id", "offset", "words"])

    return docs.mapInArrow(pick, "id long, offset long, words array<long>")


def windows_of(runs: DataFrame) -> DataFrame:
    """Each window of the runs: ``id``, ``offset``, its ``place`` in the run and its ``hash``.

    Hashes take as much room as the words, so they are computed where they are needed.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [window_hashes(words.values.to_numpy().view(np.uint64)) for words in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(hashes, pa.list_(pa.int64()))], ["id", "offset", "hashes"])

    found = runs.select("id", "offset", "words").mapInArrow(hashed, "id long, offset long, hashes array<long>")
    return found.select("id", "offset", F.posexplode("hashes").alias("place", "hash"))


def passages(uses: DataFrame) -> DataFrame:
    """Runs of overlapping windows, cut from ``words`` at ``places``: ``first``, ``id``, ``offset`` and ``words`` of each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, offsets, runs = [], [], []
            for row, (offset, places, words) in enumerate(zip(*batch.columns[2:])):
                places, words = np.sort(places.values.to_numpy()), words.values.to_numpy()
                for run in np.split(places, np.flatnonzero(np.diff(places) > WINDOW) + 1):
                    taken.append(row)
                    offsets.append(offset.as_py() + int(run[0]))
                    runs.append(words[run[0]:run[-1] + WINDOW])
            at = pa.array(taken, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(offsets, pa.int64()),
                 pa.array(runs, pa.list_(pa.int64()))], ["first", "id", "offset", "words"])

    return uses.select("first", "id", "offset", "places", "words").mapInArrow(
        cut, "first long, id long, offset long, words array<long>")


class SuffixAutomaton:
    """All runs of words of some passages; one state for each set of places where runs end."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in texts:
            last = 0
            for word in text:
                last = self._add(last, word)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state that holds exactly the runs of ``before`` followed by ``word``."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        new = self._state(self.length[before] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matched(self, text: list[int], least: int) -> list[tuple[int, int]]:
        """Longest spans of a text, of ``least`` words or more, that the passages hold."""
        spans: list[tuple[int, int]] = []
        state = length = 0
        for i, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if length >= least:
                start = i + 1 - length
                if spans and spans[-1][0] == start:
                    spans.pop()
                spans.append((start, i + 1))
        return spans


def match_references(runs: DataFrame) -> DataFrame:
    """Spans ``start`` to ``stop`` of each document ``id`` that earlier documents hold."""
    own = runs.where("id = first").groupBy("first").agg(F.collect_list("words").alias("reference"))
    others = runs.where("id != first")
    parts = others.groupBy("first").agg(F.ceil(F.sum(F.size("words")) / GROUP_WINDOWS).alias("parts"))
    groups = others.join(parts, "first").groupBy("first", F.pmod(F.xxhash64("id"), "parts").alias("part")).agg(
        F.collect_list(F.struct("id", "offset", "words")).alias("others"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for reference, members in zip(batch.column(0), batch.column(1)):
                automaton = SuffixAutomaton(reference.as_py())
                for member in members.values:
                    offset = member["offset"].as_py()
                    found += [(member["id"].as_py(), offset + start, offset + stop)
                              for start, stop in automaton.matched(member["words"].as_py(), WINDOW)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["id", "start", "stop"])

    return groups.join(own, "first").select("reference", "others").mapInArrow(match, "id long, start long, stop long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id`` and ``spans`` (``start``, ``stop``) of the words that earlier documents have too."""
    signed = cut_lineage(scan(docs)).where(f"id IS NOT NULL AND n >= {WINDOW}")
    # A document equal to an earlier one goes whole and is no reference either.
    equal = signed.groupBy("n", "d1", "d2").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    marked = signed.join(equal, ["n", "d1", "d2"], "left")
    whole = marked.where("id > first").select("id", F.lit(0).cast("long").alias("start"), F.col("n").alias("stop"))
    marks = marked.where("first IS NULL OR id = first").select("id", F.explode("marks").alias("mark"))
    common = marks.groupBy("mark").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("mark")
    chosen = marks.join(common, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    found = cut_lineage(candidate_runs(docs.join(chosen, "id").select("id", "marks", "text")))
    windows = windows_of(found)
    firsts = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("high")).where("first < high").drop("high")
    uses = windows.join(firsts, "hash").groupBy("first", "id", "offset").agg(F.collect_list("place").alias("places"))
    runs = cut_lineage(passages(uses.join(found.select("id", "offset", "words"), ["id", "offset"])))
    return match_references(runs).unionByName(whole).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without the passages of 50 words or more that a smaller id has.

    Columns: the id, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    with one space between. Words stand between white space and are compared as
    they are. What counts is the input, not what is left of it. A null or empty
    text has no words. Ids are integers; a row without one is kept whole, and rows
    that repeat an id lose the same words. Further columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for words in hash_words(batch.column(1)):
                for row, first, end in words.rows():
                    stays = np.ones(end - first, dtype=bool)
                    for span in batch.column(2)[row].as_py() or ():
                        stays[span["start"]:span["stop"]] = False
                    text = words.text[words.row_bytes[row - words.first_row]:words.row_bytes[row - words.first_row + 1]]
                    tokens = text.tobytes().split()
                    counts.append(len(stays))
                    removed.append(int(len(stays) - stays.sum()))
                    kept.append(b" ".join(t for t, s in zip(tokens, stays) if s) if removed[-1] else b" ".join(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    spans = broadcast_if_small(cut_lineage(repeated_spans(rows)))
    marked = rows.join(spans, "id", "left").select("id", "text", "spans")
    return marked.mapInArrow(keep, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what stays once repeated passages are removed."""
    cleaned = remove_repeats(read_table(prepare(spark), data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

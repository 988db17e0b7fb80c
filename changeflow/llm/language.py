"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three characters in order. A
document gets the language whose profile differs least from its own: each of its
n-grams counts how many places it is out of place, or the most possible if the
profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import prepare, read_table

# N-grams in a profile, and places counted for one that a profile lacks.
PROFILE_SIZE = 300

# Labelled documents per language that profiles are learnt from, the first by a hash of their id.
DOCS_PER_LANGUAGE = 2000

# Parts in which the documents of one language are ranked before their best are ranked together.
SAMPLE_PARTS = 64

UNKNOWN = "und"

# Characters counted at once; longer texts are counted in parts.
PART_CHARS = 1 << 20

_LETTERS = np.zeros(0, dtype=bool)


def _letters() -> np.ndarray:
    global _LETTERS
    if not len(_LETTERS):
        _LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _LETTERS


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the letters of a text as numbers, and how often each occurs; one space stands for anything else."""
    grams, counts = [], []
    for start in range(0, len(text), PART_CHARS):
        part = text[start:start + PART_CHARS].lower().encode("utf-32-le", "replace")
        codes = np.frombuffer(part, dtype="<u4").astype(np.int64)
        codes[~_letters()[codes]] = 0x20
        codes = np.concatenate([[0x20], codes, [0x20]])
        codes = codes[(codes != 0x20) | np.concatenate([[True], codes[:-1] != 0x20])]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        every = np.concatenate([codes[codes != 0x20], pairs, pairs[:-1] << 21 | codes[2:]])
        every.sort()
        edges = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        grams.append(every[edges])
        counts.append(np.diff(np.append(edges, len(every))))
    if len(grams) < 2:
        return (grams[0], counts[0]) if grams else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    merged, place = np.unique(np.concatenate(grams), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def top_grams(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties by number."""
    if len(counts) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE_SIZE]


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profile of each language from at most ``per_language`` of its labelled documents.

    Rows without text or language, or labelled as unknown, teach nothing. The profiles, a few hundred
    numbers per language, come to the driver.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h"))
    rows = rows.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    # The sample is chosen without the texts, first within parts of each language, so that one language may hold most
    # rows. Its keys, at most per_language for each language, go to every executor.
    chosen = rows.select("lang", "h")
    for part in (f"lang, pmod(h, {SAMPLE_PARTS})", "lang"):
        ranked = chosen.withColumn("n", F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY h)"))
        chosen = ranked.where(f"n <= {int(per_language)}").drop("n")
    rows = rows.join(F.broadcast(chosen.distinct()), ["lang", "h"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                grams, counts = gram_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    ["lang", "gram", "n"])

    totals = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    top = totals.withColumn("place", F.expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram)")).where(
        f"place <= {PROFILE_SIZE}").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "gram"))).alias("top"))
    return {r["lang"]: np.array([g["gram"] for g in r["top"]], dtype=np.int64) for r in top.collect()}


class Matcher:
    """Compares n-grams of a document with every profile at once."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.places = np.full((len(self.names), len(self.grams)), -1)
        for i, name in enumerate(self.names):
            self.places[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def best(self, text: str | None) -> tuple[str, float]:
        """Nearest language and how near it is, from 0 to 1; unknown without letters or profiles."""
        top = top_grams(*gram_counts(text or ""))
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        places = np.where(self.grams[at] == top, self.places[:, at], -1)
        apart = np.where(places < 0, PROFILE_SIZE, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(top))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` of each whole text; the text itself only with ``keep_text``.

    A text that is null or has no letter is ``und`` with score 0. Equal distances
    go to the first language by name. Columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    out = [*kept, text_col] if keep_text else kept
    schema = docs.select(*(F.col(f"`{c}`") for c in out)).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(profiles)
        for batch in batches:
            found = [matcher.best(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(out)], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*out, "lang_pred", "score"])

    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text_col)).mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(prepare(spark), data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles)

"""Credentials left in texts, found through a trigram index.

Each rule's regular expression implies a Boolean query over trigrams that any
match must contain. Every batch of documents gets an inverted index of just those
trigrams; intersecting its postings leaves few documents for the expression
itself. A rule that no trigram is mandatory for scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.wordhash import LOWER, text_chunks
from changeflow.session import prepare, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Public formats of well-known credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES

# Alternatives that a rule may spell out before its trigrams are taken separately.
MOST_STRINGS = 64

# A query is a trigram, ("and" | "or", queries), or None where any text may match.
Query = str | tuple[str, tuple] | None


def _both(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and any(p is None for p in parts):
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else (kind, tuple(parts)) if parts else None


def _of_strings(strings: set[str]) -> Query:
    """Trigrams that a text with any of the strings must have."""
    return _both("or", [_both("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _needs(items) -> tuple[set[str] | None, Query]:
    """All strings that a parsed expression matches, if few, and the trigrams it cannot do without."""
    run, needed, exact = {""}, [], True
    for op, value in items:
        strings, query = _needs_of(str(op), value)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        needed += [_of_strings(run), query]
        run, exact = strings if strings is not None else {""}, False
    needed.append(_of_strings(run))
    return run if exact else None, _both("and", needed)


def _needs_of(op: str, value) -> tuple[set[str] | None, Query]:
    if op == "LITERAL":
        return {chr(value).lower()}, None
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(c).lower() for _, c in value}, None
    if op == "SUBPATTERN":
        return _needs(value[-1])
    if op == "BRANCH":
        branches = [_needs(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), None
        return None, _both("or", [query for _, query in branches])
    if op in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, items = value
        strings, query = _needs(items)
        if most == 1 and strings is not None:
            return strings | {""} if least == 0 else strings, None
        return None, query if least else None
    return None, None


def trigram_query(pattern: str) -> Query:
    """Trigrams, without regard to case, that every match of a regular expression contains."""
    return _needs(re._parser.parse(pattern))[1]


def trigrams_in(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams_in, query[1]))


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


class TrigramIndex:
    """Which rows of a column have each of some trigrams."""

    def __init__(self, wanted: set[str]) -> None:
        self.names = {_code(t): t for t in wanted}
        self.wanted = np.zeros(1 << 24, dtype=bool)
        self.wanted[list(self.names)] = True

    def postings(self, column: pa.Array) -> dict[str, np.ndarray]:
        found = []
        for first, text, bounds in text_chunks(column):
            if len(text) < 3:
                continue
            low = LOWER[text].astype(np.int32)
            codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
            at = np.flatnonzero(self.wanted[codes])
            row = np.searchsorted(bounds, at, side="right") - 1
            inside = at + 3 <= bounds[row + 1]
            found.append(np.unique(codes[at[inside]].astype(np.int64) << 32 | (row[inside] + first)))
        every = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        codes, rows = every >> 32, every & 0xFFFFFFFF
        return {name: rows[slice(*np.searchsorted(codes, [code, code + 1]))] for code, name in self.names.items()}


def candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Rows out of ``n`` that satisfy a query."""
    if query is None:
        return np.arange(n)
    if isinstance(query, str):
        return postings[query]
    rows = [candidates(part, postings, n) for part in query[1]]
    merged = rows[0]
    for other in rows[1:]:
        merged = np.intersect1d(merged, other, True) if query[0] == "and" else np.union1d(merged, other)
    return merged


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id and ``spans``, each with ``start``, ``end`` and ``kind``.

    Places are characters from 0, the end exclusive. Matches of one kind do not
    overlap; spans are in order of start, then of the rules. A null or empty text
    has none. Rows that repeat an id are searched each. Further columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        index = TrigramIndex(set().union(*(trigrams_in(query) for _, _, query in queries)))
        for batch in batches:
            texts, postings = batch.column(1), index.postings(batch.column(1))
            spans: list[list] = [[] for _ in range(len(texts))]
            for order, (rule, pattern, query) in enumerate(queries):
                for row in candidates(query, postings, len(texts)):
                    for m in pattern.finditer(texts[int(row)].as_py() or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[row].append((m.start(), order, m.end(), rule.kind))
            found = [[{"start": s, "end": e, "kind": k} for s, _, e, k in sorted(row)] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "spans"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        search, f"id {id_type}, spans array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their places, and all places as text."""
    found = find_secrets(read_table(prepare(spark), data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    listed = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    base = "filter(spans, s -> s.kind IN ({}))".format(", ".join(f"'{k}'" for k in kinds))
    return found.select(
        "doc_id", *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in kinds),
        F.sha2(F.array_join(F.expr(listed.format(base)), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(listed.format("spans")), ",").alias("spans"))

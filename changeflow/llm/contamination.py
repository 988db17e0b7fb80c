"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every seven consecutive four-word hashes of a text the smallest is kept as a
fingerprint. Any ten words that a document shares with a benchmark item hold a
fingerprint of both, so joining the fingerprints misses none. Each meeting point
is then extended by comparing the words around it, which leaves only true
ten-word matches. Items of fewer than ten words are sought whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import broadcast_parts
from changeflow.session import prepare, read_table

# Anything but digits, a to z and characters outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words of a matching window, and of a fingerprint.
WINDOW, GRAM = 10, 4


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def with_next(array: str, distance: int, function: str) -> Column:
    """``function`` of each element ``a`` and the element ``b`` that comes ``distance`` later, null past the end."""
    return F.expr(f"zip_with({array}, slice({array}, {distance + 1}, greatest(size({array}), 1)), (a, b) -> {function})")


def with_marks(rows: DataFrame) -> DataFrame:
    """Add ``grams``, the hash of the four words from each word on, and ``marks``, the least of the seven from there."""
    rows = rows.withColumn("grams", with_next("words", 1, "xxhash64(a, b)"))
    rows = rows.withColumn("grams", with_next("grams", 2, "xxhash64(a, b)"))
    rows = rows.withColumn("marks", with_next("grams", 1, "least(a, b)"))
    rows = rows.withColumn("marks", with_next("marks", 2, "least(a, b)"))
    return rows.withColumn("marks", with_next("marks", WINDOW - GRAM - 3, "least(a, b)"))


def item_marks(items: DataFrame) -> DataFrame:
    """Every fingerprint of every item with the words within reach of it; a short item has one, of all its words.

    ``item_pos`` is the place of the fingerprint in ``item_words``. A window that
    holds it ends at most six words to either side, so no more are carried and an
    item takes space in proportion to its length.
    """
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("n", F.least(F.size("words"), F.lit(WINDOW)))
    reach = WINDOW - GRAM
    places = F.expr(f"""transform(
        filter(sequence(0, size(words) - 1), i -> exists(
            slice(marks, greatest(i - {reach}, 0) + 1, least(i, {reach}) + 1), m -> m = grams[i])),
        i -> struct(slice(words, greatest(i - {reach}, 0) + 1, least(i, {reach}) + {WINDOW}) AS item_words,
                    least(i, {reach}) AS item_pos, grams[i] AS mark))""")
    long_items = with_marks(items.where(f"n = {WINDOW}")).select("item_id", "n", F.explode(places).alias("place"))
    short_items = items.where(f"n < {WINDOW}").select(
        "item_id", "n", F.col("words").alias("item_words"), F.lit(0).alias("item_pos"), F.xxhash64("words", "n").alias("mark"))
    return long_items.select("item_id", "n", "place.*").unionByName(short_items)


def matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Item windows in documents: ``id``, ``n_words``, ``item_id``, window length ``n`` and first words ``starts``.

    Each document also has one row without an item, so none is lost. The item
    side is broadcast, in several parts if it is large, which leaves every
    document where it was read.
    """
    marks = item_marks(items)
    short = [r[0] for r in marks.where(f"n < {WINDOW}").select("n").distinct().collect()]
    runs = [F.expr(f"if(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}), "
                   f"i -> xxhash64(slice(words, i, {n}), {n})))") for n in short]
    rows = with_marks(texts)
    rows = rows.withColumn("marks", F.concat(F.array_distinct("marks"), *runs, F.array(F.lit(None).cast("long"))))
    # The outer form keeps Spark from computing the marks a second time as a filter.
    rows = rows.select("id", "words", "grams", F.explode_outer("marks").alias("mark"))
    parts = [rows.join(part, "mark", "left").where("mark IS NULL OR item_words IS NOT NULL")
             for part in broadcast_parts(marks, F.struct("item_id", "item_words"))]
    met = reduce(DataFrame.unionByName, parts)
    places = f"""if(n < {WINDOW},
        filter(sequence(0, size(words) - n), i -> slice(words, i + 1, n) = item_words),
        filter(sequence(0, size(grams) - 1), i -> grams[i] = mark))"""
    # Windows of the item around the meeting point, at the same distance in the document.
    windows = f"""filter(sequence(greatest(0, item_pos - {WINDOW - GRAM}), item_pos), i ->
        i + n <= size(item_words) AND p - item_pos + i >= 0
        AND slice(words, greatest(p - item_pos + i, 0) + 1, n) = slice(item_words, i + 1, n))"""
    starts = F.expr(f"""CASE WHEN item_words IS NOT NULL THEN
        flatten(transform({places}, p -> transform({windows}, i -> p - item_pos + i))) END""")
    return met.select("id", F.size("words").alias("n_words"), "item_id", "n", starts.alias("starts"))


def mark_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id with the words and items of the benchmark found in it.

    Columns: the id, ``n_words``, ``n_hit`` (words inside any matching window),
    ``n_items``, ``items`` (their ids as sorted strings) and ``contaminated``.
    Null and empty texts have no words and no hits; items without words or id
    match nothing; items with equal texts all count. Texts of any length are
    compared whole, on both sides. Rows that repeat an id are
    one document, with the word count of the longest. Further columns are
    ignored. Empty tables give an empty result or no hits.
    """
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    items = items.select("item_id", "text").where("item_id IS NOT NULL")
    hit = F.when(F.size("starts") > 0, F.struct("n", "starts"))
    found = matches(texts, items).groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set(hit).alias("hits"),
        F.array_sort(F.collect_set(F.when(F.size("starts") > 0, F.col("item_id").cast("string")))).alias("items"))
    spans = F.expr("array_sort(array_distinct(flatten(transform(hits, h -> transform(h.starts, "
                   "s -> struct(s AS start, s + h.n AS stop))))))")
    covered = F.expr("""aggregate(spans, struct(0 AS total, 0 AS reach), (a, s) -> struct(
        a.total + greatest(0, s.stop - greatest(s.start, a.reach)) AS total, greatest(a.reach, s.stop) AS reach)).total""")
    found = found.withColumn("spans", spans).withColumn("n_hit", covered.cast("long"))
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        "items", (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words repeat benchmark items, and a digest of which items."""
    prepare(spark)
    found = mark_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

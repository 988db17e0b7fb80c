"""Turns a table of documents into packed training sequences, one stage after another.

Each stage reads what the one before it wrote and works on all of it. The first
four drop documents and keep the table's columns; the last returns the place of
every token piece in the training sequences.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.contamination import mark_contaminated
from changeflow.llm.exact_copies import mark_copies, one_spaced
from changeflow.llm.language import UNKNOWN, identify, learn_profiles
from changeflow.llm.near_copies import find_families
from changeflow.llm.packing import default_ranks_file, pack
from changeflow.session import prepare, read_table, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, languages: Collection[str] = ()) -> DataFrame:
    """Keep documents whose text is in one of ``languages``, or in any language if none are named.

    Texts that are null, empty or without a letter are in none. Repeated rows are judged each.
    """
    profiles = learn_profiles(docs)
    if not profiles and not languages:
        # Without labels no language has a name, but a text with letters is in one.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify(docs, profiles, keep_text=True)
    wanted = F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") != UNKNOWN
    return named.where(wanted).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text, and one of rows that repeat.

    An id that repeats with another text loses only the text that has an earlier copy.
    """
    dropped = mark_copies(docs).where("NOT kept").select("doc_id", F.col("text_sha256").alias("copy_sha256"))
    rows = docs.withColumn("copy_sha256", F.sha2(one_spaced(docs["text"]), 256))
    # Both steps need equal ids and digests together, so the texts are shuffled once for the two.
    kept = rows.join(dropped, ["doc_id", "copy_sha256"], "left_anti").dropDuplicates(["doc_id", "copy_sha256", "text"])
    return kept.select(docs.columns)


def keep_one_of_family(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each family of near copies."""
    dropped = find_families(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return pack(docs, default_ranks_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_of_family),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(prepare(spark), data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

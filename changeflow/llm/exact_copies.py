"""Exact copies of documents, found without bringing a large group to one task.

Texts count as equal when they are identical after every run of white space is
replaced by one space. Each task first merges its own copies; the survivors of a
group are spread over salts and merged there; then the salts' winners are merged.
The whole text is part of the key in each step, so equal digests never suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import prepare, read_table

# Runs of white space that are not already one space.
SPACE_RUNS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Tasks that share the merging of one group's survivors.
SALTS = 32


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (its smallest id) and ``group_size``."""
    texts = docs.select(F.col(id_col).alias("id"), one_spaced(F.col(text_col)).alias("body"))
    texts = texts.withColumn("digest", F.sha2("body", 256))
    merged = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "body").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    return (merged.groupBy("digest", "body").agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select(F.col("digest").alias("text_sha256"), "keep_id", "group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    A null text counts as empty, so null, empty and blank-free texts follow the
    same rule. Rows that repeat an id with the same text share one verdict and
    each counts in ``group_size``; a null id stays only when its text has no
    other. Further columns are ignored; an empty table gives an empty result.
    """
    repeated = copy_groups(docs, id_col, text_col).where("group_size > 1")
    own = docs.select(F.col(id_col), F.sha2(one_spaced(F.col(text_col)), 256).alias("text_sha256"))
    joined = own.join(repeated, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return joined.select(
        F.col(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    return mark_copies(read_table(prepare(spark), data_dir, "documents"))

"""Streaming inputs: change topics as streams of raw records.

Production reads Kafka with ``readStream.format("kafka")``; offline, the same
record columns are read from Parquet files with the file stream source.
Either way the stream has a declared schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import MESSAGE_SCHEMA


def file_stream(spark: SparkSession, folder: str, file_name: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet tables of ``folder`` matching ``file_name`` (a glob), each a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a glob may name a single file, so a plain name becomes a glob of one choice.
    return reader.parquet(f"{folder}/{{{file_name}}}")


def message_file_stream(spark: SparkSession, folder: str, file_name: str, **kw) -> DataFrame:
    """Raw change-topic records from Parquet files, with the record schema."""
    return file_stream(spark, folder, file_name, MESSAGE_SCHEMA, **kw)


def kafka_messages(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Raw change-topic records from Kafka (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` caps the records per micro-batch (the rate
    limit); ``min_partitions`` splits large topic partitions across tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    raw = reader.load()
    return raw.select(
        F.col("topic").alias("msg_topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )

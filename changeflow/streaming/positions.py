"""Which records of a topic earlier micro-batches have already handled.

Brokers redeliver records, sometimes days later. A record is known by its
position, so a stream that appends its output remembers every position it has
stored. Positions are nearly gapless, so they are kept as offset ranges per topic
partition: a few rows stand for millions of records, whatever their age. Ranges end
at fixed block borders, which spreads a busy partition over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import POSITION
from changeflow.operators.intervals import merge_intervals
from changeflow.sinks import tables

# Offsets per block.
BLOCK = 1_000_000

# Ranges that are sent to every executor; more are joined with a shuffle.
BROADCAST_RANGES = 500_000

TOPIC, PARTITION, OFFSET = POSITION
RANGE_KEYS = [TOPIC, PARTITION, "block"]
RANGES_SCHEMA = T.StructType([
    T.StructField(TOPIC, T.StringType()), T.StructField(PARTITION, T.IntegerType()), T.StructField("block", T.LongType()),
    T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType()),
])


def join_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges of a block that overlap or follow each other."""
    return merge_intervals(ranges, RANGE_KEYS, "first_offset", "last_offset", step=1)


class PositionRegister:
    """Offset ranges stored under ``root``: one part per micro-batch, folded into a base now and then."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark, self.root, self.compact_every = spark, root, compact_every

    def ranges(self, before: int) -> DataFrame:
        """Ranges stored by batches before the given one."""
        # Part n holds batch n - 1, and base n covers all parts up to n.
        base = tables.latest_version(self.spark, f"{self.root}/base", before + 1)
        parts = tables.read_parts(self.spark, f"{self.root}/parts", RANGES_SCHEMA, base[0] if base else None, before)
        return parts.unionByName(self.spark.read.schema(RANGES_SCHEMA).parquet(base[1])) if base else parts

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records that no earlier batch has stored. Copies within the batch remain.

        A repeated batch gets the same answer, since only earlier ones count.
        """
        known = self.ranges(batch_id)
        known = F.broadcast(known) if known.limit(BROADCAST_RANGES + 1).count() <= BROADCAST_RANGES else known
        k = known.select(*[F.col(c).alias(f"_{c}") for c in known.columns])
        same = ((F.col(TOPIC) == F.col(f"_{TOPIC}")) & (F.col(PARTITION) == F.col(f"_{PARTITION}"))
                & (F.expr(f"{OFFSET} div {BLOCK}") == F.col("_block"))
                & F.col(OFFSET).between(F.col("_first_offset"), F.col("_last_offset")))
        return batch.join(k, same, "left_anti")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the positions of a batch whose output is stored."""
        positions = batch.select(TOPIC, PARTITION, F.expr(f"{OFFSET} div {BLOCK}").alias("block"),
                                 F.col(OFFSET).alias("first_offset"), F.col(OFFSET).alias("last_offset")).distinct()
        tables.write_part(join_ranges(positions).coalesce(1), f"{self.root}/parts", batch_id + 1)
        if (batch_id + 1) % self.compact_every == 0:
            tables.write_version(join_ranges(self.ranges(batch_id + 1)), f"{self.root}/base", batch_id + 1)


def append_once(stream: DataFrame, root: str, store, trigger: dict | None = None):
    """Start a query that gives ``store(batch, batch_id)`` each record of a topic once, however late a copy comes.

    ``store`` must leave the same output when a batch is repeated, for example
    by writing it as a numbered part. The stream stops at the end of the
    available input unless ``trigger`` says otherwise.
    """
    register = PositionRegister(stream.sparkSession, f"{root}/positions")

    def process(batch: DataFrame, batch_id: int) -> None:
        unseen = register.unseen(batch, batch_id)
        store(unseen, batch_id)
        register.add(unseen, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()

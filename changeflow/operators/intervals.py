"""Intervals per key: merging those that overlap, and the periods in which each change was current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.model import ID, TS
from changeflow.operators.changes import drop_before_images, drop_null_keys, latest_per_key
from changeflow.session import cut_lineage


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str, step: int = 0) -> DataFrame:
    """Merge the closed intervals of each key that overlap, or that begin at most ``step`` behind the end of another."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col(start) > (reached + step if step else reached), F.lit(True))
    numbered = df.withColumn("_begins", begins.cast("int")).withColumn("_interval", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_interval").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_interval")


def validity_periods(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each change with the time ``valid_from`` which and until which (``valid_to``) it was its key's newest version.

    A change ends when the first newer version happens, which may be before
    it happened itself: then it was never current and is left out. NULL means
    that it still is. Deletes are kept.

    That time is a running minimum from the newest version backwards. Only
    keys, versions and times are sorted for it, by ranges that also cut a busy
    key into blocks; each block adds the minimum of the blocks behind it.
    """
    rows = drop_null_keys(drop_before_images(changes), keys)
    versions = rows.groupBy(*keys, ID).agg(F.max(TS).alias("valid_from"))
    # Stored, since the block of a row must not change any more.
    blocked = cut_lineage(versions.repartitionByRange(*keys, ID).withColumn("_block", F.spark_partition_id()))
    lowest = blocked.groupBy(*keys, "_block").agg(F.min("valid_from").alias("_lowest"))
    behind = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = lowest.withColumn("_behind", F.min("_lowest").over(behind)).drop("_lowest")
    newer = Window.partitionBy(*keys, "_block").orderBy(F.desc(ID)).rowsBetween(Window.unboundedPreceding, -1)
    timed = blocked.join(lowest, [*keys, "_block"]).withColumn(
        "valid_to", F.least(F.min("valid_from").over(newer), "_behind")).drop("_block", "_behind")
    current = timed.where("valid_to IS NULL OR valid_to > valid_from")
    # Rows are shuffled once, by key and version, which spreads a busy key as well.
    found = rows.join(current, [*keys, ID]).where(F.col(TS) == F.col("valid_from"))
    return latest_per_key(found, [*keys, ID], [TS])

"""Totals per group of the rows that are current, kept up to date from a stream of their changes.

A batch is compared with the stored rows of its own keys only. What a row
added to its old group is taken out and what it adds to its new one comes in,
so late changes, repeats and moves between groups leave the totals exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import DELETE, ID, TS
from changeflow.operators.changes import drop_before_images, drop_null_keys, latest_per_key, op_is
from changeflow.sinks import tables
from changeflow.sinks.state import StateTable

DELETED = "deleted"


class GroupTotals:
    """Number of live rows per ``group`` and the sum of their ``amount``, a decimal with two places.

    Folders under ``root``: ``rows`` (the newest change of each key) and
    ``totals``, where each batch delivers the groups that it changed, those
    left without rows included. Of changes with one version the later event
    time counts, then a delete, the higher amount and the greater group.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, group: str, amount: str, schema: T.StructType, compact_every: int = 10):
        self.spark = spark
        self.root = root
        self.key, self.group, self.amount = key, group, amount
        self.columns = [key, group, amount, ID, TS]
        self.order = [ID, TS, DELETED, amount, group]
        self.compact_every = compact_every
        fields = [schema[c] for c in self.columns] + [T.StructField(DELETED, T.IntegerType())]
        self.rows = StateTable(spark, f"{root}/rows", [key], T.StructType(fields), order=self.order)
        self.totals_schema = T.StructType([schema[group]]).add("rows", "long").add("known", "long").add(
            "total", "decimal(28,2)").add("batch_id", "long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of changes (the ``foreachBatch`` function); a repeated batch changes nothing."""
        changes = drop_null_keys(drop_before_images(batch), [self.key]).select(
            *self.columns, F.coalesce(op_is(DELETE), F.lit(False)).cast("int").alias(DELETED))
        newest = latest_per_key(changes, [self.key], self.order).persist()
        before = self.rows.read(upto=batch_id).join(newest.select(self.key), self.key, "left_semi")
        after = latest_per_key(before.unionByName(newest), [self.key], self.order)
        amount = F.col(self.amount)
        moved = after.withColumn("sign", F.lit(1)).unionByName(
            before.withColumn("sign", F.lit(-1)).withColumn(self.amount, -amount)).where(f"{DELETED} = 0")
        change = moved.groupBy(self.group).agg(
            F.sum("sign").alias("rows"), F.sum(F.when(amount.isNotNull(), F.col("sign")).otherwise(0)).alias("known"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("total")).where("rows != 0 OR known != 0 OR total != 0")
        stored = self.delivered(batch_id - 1).drop("batch_id").withColumn("changed", F.lit(False))
        totals = stored.unionByName(change.withColumn("changed", F.lit(True))).groupBy(self.group).agg(
            F.sum("rows").alias("rows"), F.sum("known").alias("known"), F.sum("total").cast("decimal(28,2)").alias("total"),
            F.max("changed").alias("changed")).where("changed").drop("changed")
        tables.write_part(totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.root}/totals", batch_id)
        self.rows.append(newest, batch_id)
        newest.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self.rows.compact(batch_id + 1)

    def delivered(self, upto: int | None = None) -> DataFrame:
        """Newest totals of every group that had rows at any time, up to batch ``upto``."""
        parts = tables.read_parts(self.spark, f"{self.root}/totals", self.totals_schema, upto=upto)
        return latest_per_key(parts, [self.group], ["batch_id"])

    def current(self) -> DataFrame:
        """Groups with live rows: ``rows``, and ``total``, which is NULL if no amount is known."""
        return self.delivered().where("rows > 0").select(self.group, "rows", F.when(F.col("known") > 0, F.col("total")).alias("total"))

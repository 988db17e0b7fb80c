"""Row offsets (``col[n]``: the value ``n`` rows away) that survive hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` sorts each key in a single
task, so a key holding a third of all rows becomes a third of the job in one
task. Here rows are range-partitioned on (key, order), which splits even a
single hot key over many partitions, and sorted within each partition; the
sorted table is checkpointed so its row order is fixed. Each row's global
position follows from its partition's starting count (one small count per
partition) and its place in the partition. Positions are cut into blocks of
equal size; rows within ``max |n|`` of a block's edge are also copied into
the neighbouring block, so a window over each block (balanced by
construction) sees every row it needs. A neighbour only counts when it has
the same key, which in key order means the key did not change in between.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import cut_lineage

_SPLIT = 1 << 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def row_offsets(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str,
                offsets: Mapping[str, int], partitions: int | None = None) -> DataFrame:
    """Add one column per entry of ``offsets``: ``value`` of the row ``n`` rows away.

    ``n < 0`` reads earlier rows, ``n > 0`` later rows, within the same
    ``partition_by`` key in ``order_by`` order; out of range gives NULL.
    ``order_by`` must order rows totally within a key.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order = list(partition_by), list(order_by)
    reach = max(abs(n) for n in offsets.values())
    ranged = cut_lineage(df.repartitionByRange(n_parts, *keys, *order).sortWithinPartitions(*keys, *order))
    part = F.spark_partition_id()
    numbered = ranged.withColumn("_part", part).withColumn(
        "_idx", F.monotonically_increasing_id() - part.cast("long") * F.lit(_SPLIT))
    counts = {r["_part"]: r["n"] for r in numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = [counts.get(p, 0) for p in range(ranged.rdd.getNumPartitions())]
    starts = [0, *accumulate(sizes)][:-1]
    total = sum(sizes)
    block = max(4 * reach, -(-total // max(n_parts, 1)), 1)
    pos = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_part") + 1) + F.col("_idx")
    placed = numbered.withColumn("_pos", pos).drop("_part", "_idx")
    home = F.floor(F.col("_pos") / F.lit(block)).cast("long")
    offset_in_block = F.col("_pos") - home * F.lit(block)
    copies = F.array(
        F.struct(home.alias("b"), F.lit(True).alias("own")),
        F.when(offset_in_block >= F.lit(block - reach), F.struct((home + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(offset_in_block < F.lit(reach), F.struct((home - 1).alias("b"), F.lit(False).alias("own"))),
    )
    spread = placed.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_copy"))
    spread = spread.select("*", F.col("_copy.b").alias("_block"), F.col("_copy.own").alias("_own")).drop("_copy")
    w = Window.partitionBy("_block").orderBy("_pos")

    def same_key(n: int):
        cond = F.lit(True)
        for k in keys:
            other = F.lag(k, -n).over(w) if n < 0 else F.lead(k, n).over(w)
            cond = cond & other.eqNullSafe(F.col(k))
        return cond

    shifted = [
        F.when(same_key(n), F.lag(value, -n).over(w) if n < 0 else F.lead(value, n).over(w)).alias(name)
        for name, n in offsets.items()
    ]
    out = spread.select(*df.columns, "_own", *shifted).where("_own")
    return out.select(*df.columns, *offsets)


def heavy_key(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Whether one key holds more rows than a fair share of one task.

    One aggregation over the key columns only (combined map-side).
    """
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stats = df.groupBy(*partition_by).count().agg(F.max("count").alias("top"), F.sum("count").alias("total")).first()
    return bool(stats["top"]) and stats["top"] * parallelism > stats["total"]


def balanced_row_offsets(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str,
                         named: Mapping[str, int], heavy: bool | None = None) -> DataFrame:
    """Row offsets by windows, or over range partitions when a key is too heavy for one task.

    ``heavy`` may be decided by the caller on a cheaper source of the keys
    (see :func:`heavy_key`); otherwise it is measured on ``df``.
    """
    if heavy if heavy is not None else heavy_key(df, partition_by):
        return row_offsets(df, partition_by, order_by, value, named)
    return row_offsets_by_window(df, partition_by, order_by, value, named)


def row_offsets_by_window(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str,
                          offsets: Mapping[str, int]) -> DataFrame:
    """The same columns with ``lag``/``lead`` windows, for keys known to be small."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    cols = [(F.lag(value, -n) if n < 0 else F.lead(value, n)).over(w).alias(name) for name, n in offsets.items()]
    return df.select("*", *cols)

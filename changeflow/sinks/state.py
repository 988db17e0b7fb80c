"""Current-state tables maintained by micro-batches, merged on read.

A state table is a committed base plus the change parts appended after it.
Each micro-batch appends only its own compacted changes, so a batch costs
work in proportion to the batch, not to the table. Reading the table applies
the versioned-merge rule over base and parts with the same map-side-combined
aggregate used everywhere else: per key the highest version wins, and on
equal versions the base stays, then the later event time.

The base is cut into slices by a hash of the key. Compaction folds the parts
into it from time to time: it rewrites only slices that the parts touch, then
switches to a new list of slices in one step, so readers never see half a
table and unchanged slices are not copied.

Part ``n`` holds batch ``n - 1``; base version ``v`` covers every part up
to ``v`` (version 0 is the initial table). Repairs are rows delivered beside
the stream. They have numbers of their own and are always merged, which the
versions make harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import ID, TS
from changeflow.operators.changes import latest_per_key
from changeflow.sinks import tables


SLICES = "slice int, folder string"


class StateTable:
    """A keyed current-state table under ``root`` (``base`` versions, ``parts`` and ``repairs``).

    ``order`` names the columns whose greatest values make a row win its key;
    ``_stored`` is 1 for rows of the base.
    """

    # Most touched keys whose list is broadcast when reading (about 8 bytes each for numeric keys).
    BROADCAST_KEYS = 2_000_000

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType, slices: int = 32,
                 order: Sequence[str] = (ID, "_stored", TS)):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.schema = schema
        self.slices = slices
        self.order = list(order)

    def _slice(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.slices)).cast("int")

    def _base(self) -> tuple[int, list[tuple[int, str]]]:
        """Version of the base and its slices with their folders."""
        found = tables.latest_version(self.spark, f"{self.root}/base")
        if found is None:
            return 0, []
        return found[0], [tuple(row) for row in self.spark.read.schema(SLICES).parquet(found[1]).collect()]

    def _open(self, slices: list[tuple[int, str]]) -> DataFrame:
        if not slices:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[folder for _, folder in slices])

    def _write_base(self, rows: DataFrame, version: int, kept: list[tuple[int, str]]) -> None:
        """Write rows as new slices and commit them with the kept ones as base ``version``."""
        folder = f"{self.root}/slices/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames(), self._slice().alias("_slice")).repartition("_slice").write.partitionBy(
            "_slice").parquet(folder)
        written = [(int(name.removeprefix("_slice=")), f"{folder}/{name}")
                   for name in tables.child_dirs(self.spark, folder) if name.startswith("_slice=")]
        tables.write_version(self.spark.createDataFrame(kept + written, SLICES).coalesce(1), f"{self.root}/base", version)

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as the initial base (version 0), unless there is a base already."""
        if tables.latest_version(self.spark, f"{self.root}/base") is None:
            self._write_base(df, 0, [])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch's changes, already shaped as state rows and compacted per key."""
        tables.write_part(rows.select(*self.schema.fieldNames()), f"{self.root}/parts", batch_id + 1)

    def repair(self, rows: DataFrame, number: int) -> str:
        """Merge rows that did not come with the stream, as repair ``number``; returns their folder."""
        return tables.write_part(rows.select(*self.schema.fieldNames()), f"{self.root}/repairs", number)

    def read(self, upto: int | None = None) -> DataFrame:
        """The current table: base merged with the parts written after it (up to part ``upto``).

        Only keys touched by the parts are merged. When their count is
        within ``BROADCAST_KEYS`` (counted, so the bound is proven) the key
        list is broadcast and the base is split without a shuffle; beyond
        it, base and parts are merged with one grouped aggregation.
        """
        version, slices = self._base()
        base, changed = self._open(slices), self._parts(version, upto)
        if changed is None:
            return base
        touched_keys = changed.select(*self.keys).distinct()
        if touched_keys.count() > self.BROADCAST_KEYS:
            return self._fold(base, changed)
        keys = F.broadcast(touched_keys)
        return base.join(keys, self.keys, "left_anti").select(*self.schema.fieldNames()).unionByName(
            self._fold(base.join(keys, self.keys, "left_semi"), changed))

    def _parts(self, after: int, upto: int | None) -> DataFrame | None:
        """Changes appended after a base version and all repairs, or None if there are none."""
        parts = tables.complete_attempts(self.spark, f"{self.root}/parts", tables.PART, after, upto)
        repairs = tables.complete_attempts(self.spark, f"{self.root}/repairs", tables.PART)
        folders = [*parts.values(), *repairs.values()]
        return self.spark.read.schema(self.schema).parquet(*sorted(folders)) if folders else None

    def _fold(self, base: DataFrame, changed: DataFrame) -> DataFrame:
        rows = base.withColumn("_stored", F.lit(1)).unionByName(changed.withColumn("_stored", F.lit(0)))
        return latest_per_key(rows, self.keys, self.order).select(*self.schema.fieldNames())

    def stored_versions(self) -> DataFrame:
        """How many rows base and parts hold of each key."""
        version, slices = self._base()
        rows, changed = self._open(slices).select(*self.keys), self._parts(version, None)
        rows = rows if changed is None else rows.unionByName(changed.select(*self.keys))
        return rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("stored_versions"))

    def compact(self, upto: int) -> None:
        """Fold the parts up to ``upto`` into base version ``upto``; slices without changes stay as they are."""
        version, slices = self._base()
        changed = self._parts(version, upto) if version < upto else None
        if changed is None:
            return
        touched = {row[0] for row in changed.select(self._slice()).distinct().collect()}
        base = self._open([s for s in slices if s[0] in touched])
        self._write_base(self._fold(base, changed), upto, [s for s in slices if s[0] not in touched])

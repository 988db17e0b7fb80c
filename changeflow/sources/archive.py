"""The raw-message archive: storing, describing and replaying change messages.

Raw initial and increment messages are stored byte for byte in Parquet, in
units: table (first four namespace parts), version, protocol, validity and
arrival date. A unit's files have a bounded size and follow event time. An
index beside them holds each file's unit, size and event times, so a replay
opens only files that its range touches. Files count once the index names
them: a write that fails or is repeated never shows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import model
from changeflow.functions.times import parse_dash_datetime
from changeflow.sinks import tables
from changeflow.sources import envelope

UNIT = ["ns_table", "ns_version", "protocol", "valid", "arrival_date"]
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("msg_topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("min_ts", T.TimestampType()),
    T.StructField("max_ts", T.TimestampType()),
    T.StructField("ns_table", T.StringType()),
    T.StructField("ns_version", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("arrival_date", T.DateType()),
])
INDEX_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    *ARCHIVE_SCHEMA.fields[-len(UNIT):],
    T.StructField("messages", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("min_ts", T.TimestampType()),
    T.StructField("max_ts", T.TimestampType()),
])

# Most bytes of message values in one file, unless a single message is longer.
FILE_BYTES = 128 * 1024 * 1024


def tuple_times(field_names: Column, payload: Column, millis: bool = False) -> Column:
    """Event times of every tuple of a message, read by the position of ``ums_ts_``."""
    idx = F.array_position(field_names, F.lit(model.TS))
    return F.transform(payload, lambda e: F.when(idx > 0, parse_dash_datetime(F.get(e["tuple"], (idx - 1).cast("int")), millis)))


def archive_rows(msgs: DataFrame, protocols=(model.INITIAL, model.INCREMENT), dedupe: bool = True) -> DataFrame:
    """One archive row per record of the given protocols, invalid bodies included.

    ``valid`` is false when the body is unreadable or has no payload array;
    ``min_ts``/``max_ts`` span the message's tuple event times (NULL when
    invalid or without tuples).
    """
    base = envelope.dedupe_positions(msgs) if dedupe else msgs
    routed = envelope.with_envelope(envelope.with_routing(base))
    chosen = routed.where(F.col("protocol").isin(*protocols))
    valid = F.col("readable") & F.col("payload").isNotNull()
    times = F.filter(tuple_times(F.col("field_names"), F.col("payload")), lambda t: t.isNotNull())
    return chosen.select(
        *model.MESSAGE_COLUMNS,
        F.when(valid, F.array_min(times)).alias("min_ts"),
        F.when(valid, F.array_max(times)).alias("max_ts"),
        envelope.namespace_prefix(F.col("namespace")).alias("ns_table"),
        envelope.namespace_part(F.col("namespace"), 4).alias("ns_version"),
        F.col("protocol"),
        valid.alias("valid"),
        F.to_date("msg_ts").alias("arrival_date"),
    )


def manifest(archived: DataFrame) -> DataFrame:
    """Message count and event-time range per archive unit (times cut to milliseconds)."""
    return archived.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("messages"),
        F.date_trunc("millisecond", F.min("min_ts")).alias("min_ts"),
        F.date_trunc("millisecond", F.max("max_ts")).alias("max_ts"),
    )


def cut_units(rows: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Number the files that each unit's messages go to (``slice``), in order of event time.

    A slice takes the messages that begin within three quarters of a file's
    size, so messages of up to a quarter of it keep every slice below that
    size and all but a unit's last above half of it. Sizes are summed per
    minute first; only messages of one minute are ever sorted together.
    """
    size = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")
    sized = rows.withColumn("value_bytes", size).withColumn("minute", F.coalesce(F.unix_seconds("min_ts"), F.lit(-1)) / 60)
    sized = sized.withColumn("minute", F.floor("minute")).withColumn("unit", F.xxhash64(*UNIT))
    minutes = sized.groupBy("unit", "minute").agg(F.sum("value_bytes").alias("minute_bytes"))
    by_time = Window.partitionBy("unit").orderBy("minute")
    minutes = minutes.withColumn("earlier", F.sum("minute_bytes").over(by_time) - F.col("minute_bytes"))
    minutes = minutes.withColumn("unit_bytes", F.sum("minute_bytes").over(Window.partitionBy("unit")))
    large = minutes.where(F.col("unit_bytes") > file_bytes)
    if large.isEmpty():
        return sized.withColumn("slice", F.lit(0).cast("long")).drop("minute", "unit")
    within = Window.partitionBy("unit", "minute").orderBy("min_ts", *model.POSITION).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(large.drop("minute_bytes", "unit_bytes"), ["unit", "minute"], "left")
    begins = F.col("earlier") + F.sum("value_bytes").over(within) - F.col("value_bytes")
    return placed.withColumn("slice", F.coalesce(F.floor(begins / (file_bytes * 3 // 4)), F.lit(0))).drop("minute", "unit", "earlier")


class Archive:
    """The archive under ``root``: ``files`` by write and unit, and the ``index`` that names the current ones.

    Each write adds a numbered part to the index. Compaction writes a new base
    of the index, which replaces the parts up to its number at once.
    """

    def __init__(self, spark: SparkSession, root: str, file_bytes: int = FILE_BYTES):
        self.spark, self.root, self.file_bytes = spark, root, file_bytes

    def _write(self, rows: DataFrame) -> DataFrame:
        """Store rows in new files, one per unit and slice, and describe these."""
        folder = f"{self.root}/files/write={uuid.uuid4().hex}"
        rows = rows.select(*ARCHIVE_SCHEMA.fieldNames()).persist()
        try:
            cut = cut_units(rows, self.file_bytes)
            (cut.repartition(*UNIT, "slice").sortWithinPartitions(*UNIT, "slice", "min_ts")
             .write.partitionBy(*UNIT, "slice").parquet(folder))
        finally:
            rows.unpersist()
        schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("value_bytes", T.LongType())])
        stored = self.spark.read.schema(schema).parquet(folder)
        return stored.groupBy(F.col("_metadata.file_path").alias("file_path"), *UNIT).agg(
            F.count(F.lit(1)).alias("messages"), F.sum("value_bytes").alias("bytes"),
            F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))

    def append(self, rows: DataFrame, number: int) -> None:
        """Store rows (see :func:`archive_rows`) as part ``number``, unless that part is already stored."""
        if not tables.committed_part(self.spark, f"{self.root}/index/parts", number) and not rows.isEmpty():
            tables.write_part(self._write(rows), f"{self.root}/index/parts", number)

    def index(self, upto: int | None = None) -> DataFrame:
        """One row per current file: path, unit, messages, bytes of their values and event times."""
        base = tables.latest_version(self.spark, f"{self.root}/index/base")
        parts = tables.read_parts(self.spark, f"{self.root}/index/parts", INDEX_SCHEMA, base[0] if base else None, upto)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(base[1]).unionByName(parts) if base else parts

    def open(self, files: DataFrame) -> DataFrame:
        """The messages in the given files of the index."""
        paths = [unquote(row["file_path"]) for row in files.select("file_path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        reader = self.spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{self.root}/files")
        return reader.parquet(*paths).select(*ARCHIVE_SCHEMA.fieldNames())

    def read(self, table: str, start, end, version: str = "*",
             protocols: Sequence[str] = (model.INITIAL, model.INCREMENT)) -> DataFrame:
        """Valid messages of one table with event times in ``[start, end]``.

        Version ``*`` means the highest version present. Files outside the
        range are not opened, and within files row groups are skipped by the
        same bounds.
        """
        files = self.index().where((F.col("ns_table") == table.lower()) & F.col("valid") & F.col("protocol").isin(*protocols))
        if version == "*":
            version = self.index().where(F.col("ns_table") == table.lower()).agg(
                F.max(F.expr("try_cast(ns_version AS BIGINT)"))).first()[0]
        lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
        overlaps = (F.col("min_ts") <= hi) & (F.col("max_ts") >= lo)
        return self.open(files.where((F.col("ns_version") == F.lit(str(version))) & overlaps)).where(overlaps)

    def compact(self, upto: int) -> None:
        """Rewrite the units that several writes put in files of their own, up to part ``upto``, and switch to the result.

        Files of one write are large enough and in order already. A repeated
        run finds its base committed and changes nothing.
        """
        base = tables.latest_version(self.spark, f"{self.root}/index/base")
        if base and base[0] >= upto:
            return
        write = F.regexp_extract("file_path", "/write=([^/]+)/", 1)
        by_unit = Window.partitionBy(*UNIT)
        current = self.index(upto).withColumn("spread", F.min(write).over(by_unit) != F.max(write).over(by_unit))
        spread, kept = current.where("spread"), current.where("NOT spread").drop("spread")
        if not spread.isEmpty():
            kept = kept.unionByName(self._write(self.open(spread)))
        tables.write_version(kept, f"{self.root}/index/base", upto)

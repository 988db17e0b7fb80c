"""Stream joins against buffered streams, with hold-and-retry of unmatched rows.

Each micro-batch:

1. appends the other streams' new rows to their buffers first (so rows of
   the same batch can match) and evicts rows older than the horizon minus a
   retention period, the horizon being the running maximum of batch minimum
   event times;
2. adds the held source rows to the new ones and runs every step;
3. emits rows that pass the completeness check;
4. treats a failing row as expired when its event time is at or before the
   new rows' minimum event time minus the timeout (whole seconds), and then
   sends, drops or alerts it;
5. holds the remaining rows in their original, untransformed form.

The state functions are pure ``(state, batch) -> (output, state)``
functions over DataFrames; :class:`BufferedJoinRunner` only persists their
results as versions keyed by batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import TS
from changeflow.operators.steps import Step, run_steps
from changeflow.sinks import tables

BUFFER_STATE = T.StructType([
    T.StructField("horizon", T.TimestampType()),
    T.StructField("pieces", T.ArrayType(T.StructType([T.StructField("folder", T.StringType()), T.StructField("day", T.StringType())]))),
])


class JoinBuffer:
    """Rows of another stream, kept for joins until they are ``retention_seconds`` older than the horizon.

    Each batch appends its own rows, in one piece per day of event time, and a
    small list of the pieces that still count. A piece expires as a whole when
    its day has passed; nothing is written again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, retention_seconds: int, ts: str = TS):
        self.spark, self.root, self.schema, self.retention, self.ts = spark, root, schema, retention_seconds, ts

    def _state(self, before: int | None = None) -> tuple[datetime | None, list[tuple[str, str]]]:
        rows = tables.read_version(self.spark, f"{self.root}/state", BUFFER_STATE, before).collect()
        return (rows[0]["horizon"], [tuple(p) for p in rows[0]["pieces"]]) if rows else (None, [])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch's rows and advance the horizon; a repeated batch changes nothing."""
        horizon, pieces = self._state(batch_id)
        day = F.date_format(self.ts, "yyyy-MM-dd").alias("_day")
        folder = tables.write_part(rows.select(*self.schema.fieldNames(), day), f"{self.root}/parts", batch_id, ["_day"])
        horizon = next_horizon(horizon, self.spark.read.schema(self.schema).parquet(folder), self.ts)
        pieces += [(f"{folder}/{name}", name.removeprefix("_day=")) for name in tables.child_dirs(self.spark, folder)
                   if name.startswith("_day=") and "HIVE_DEFAULT" not in name]
        if horizon is not None:
            # One day more, since the driver's time zone may differ from that of the days.
            oldest = (horizon - timedelta(days=1, seconds=self.retention)).strftime("%Y-%m-%d")
            pieces = [piece for piece in pieces if piece[1] >= oldest]
        tables.write_version(self.spark.createDataFrame([(horizon, pieces)], BUFFER_STATE).coalesce(1), f"{self.root}/state", batch_id)

    def read(self) -> DataFrame:
        """The rows that are not too old, as of the last batch."""
        horizon, pieces = self._state()
        rows = (self.spark.read.schema(self.schema).parquet(*[folder for folder, _ in pieces]) if pieces
                else self.spark.createDataFrame([], self.schema))
        return retain(rows, rows.limit(0), horizon, self.retention, self.ts) if pieces else rows


def retain(buffer: DataFrame, new: DataFrame, horizon, retention_seconds: int, ts: str = TS) -> DataFrame:
    """Buffer plus new rows, keeping rows with ``ts >= horizon - retention``."""
    rows = buffer.unionByName(new)
    if horizon is None:
        return rows
    cutoff = F.lit(horizon).cast("timestamp") - F.make_dt_interval(secs=F.lit(retention_seconds))
    return rows.where(F.col(ts) >= cutoff)


def next_horizon(previous, new: DataFrame, ts: str = TS):
    """Running maximum of batch minimum event times (a single value)."""
    low = new.agg(F.min(ts).alias("m")).first()["m"]
    if previous is None:
        return low
    if low is None:
        return previous
    return max(previous, low)


@dataclass
class HoldResult:
    ready: DataFrame
    held: DataFrame
    alerts: DataFrame
    enriched: DataFrame  # persisted, since the other three are taken from it


def hold_and_retry(new: DataFrame, held: DataFrame, steps: Sequence[Step], complete: Column,
                   timeout_seconds: int, action: str, identity: Sequence[str], ts: str = TS) -> HoldResult:
    """Run steps over new and held rows; emit complete rows, hold or expire the rest.

    ``identity`` columns identify a source row through the steps, so held
    rows are kept in their original form. ``action`` is ``send``, ``drop``
    or ``alert`` for expired rows.
    """
    if action not in ("send", "drop", "alert"):
        raise ValueError(f"unknown timeout action {action!r}")
    batch_min = new.agg(F.min(ts).alias("m")).first()["m"]
    rows = new.unionByName(held)
    result = run_steps(rows, steps).withColumn("_complete", F.coalesce(complete, F.lit(False))).persist()
    ok = result.where("_complete").drop("_complete")
    failing = result.where(~F.col("_complete")).drop("_complete")
    if batch_min is None:
        expired_cond = F.lit(False)
    else:
        limit = F.unix_seconds(F.lit(batch_min).cast("timestamp")) - F.lit(timeout_seconds)
        expired_cond = F.coalesce(F.unix_seconds(F.col(ts)) <= limit, F.lit(False))
    expired = failing.where(expired_cond)
    waiting = failing.where(~expired_cond).select(*identity).distinct()
    ready = ok.unionByName(expired) if action == "send" else ok
    alerts = expired if action == "alert" else expired.limit(0)
    waiting = waiting.select(*[F.col(c).alias(f"_w_{c}") for c in identity])
    match = None
    for c in identity:
        cond = F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        match = cond if match is None else match & cond
    return HoldResult(ready=ready, held=rows.join(waiting, match, "left_semi"), alerts=alerts, enriched=result)


@dataclass
class BufferedStream:
    """Another stream buffered for joins: how to take its rows from a batch."""

    name: str
    rows: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    retention_seconds: int


@dataclass
class BufferedJoinRunner:
    """Joins a source stream to buffered streams, holding unmatched rows.

    ``source`` takes the source rows from a decoded batch; ``steps`` receive
    the rows and a dict of buffer DataFrames and return enriched rows;
    ``complete`` flags rows ready to emit.
    """

    spark: SparkSession
    root: str
    decode: Callable[[DataFrame], DataFrame]
    buffers: list[BufferedStream]
    source: Callable[[DataFrame], DataFrame]
    source_schema: T.StructType
    identity: list[str]
    steps: Callable[[DataFrame, dict], DataFrame]
    complete: Column
    output_schema: T.StructType
    timeout_seconds: int = 3600
    action: str = "send"
    ts: str = TS

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.decode(batch).persist()
        try:
            current = {}
            for buf in self.buffers:
                kept = self._buffer(buf)
                kept.add(buf.rows(decoded), batch_id)
                current[buf.name] = kept.read()
            rows = self.source(decoded)
            # A row without an event time can neither expire nor set the horizon.
            undated = rows.where(F.col(self.ts).isNull())
            if not undated.isEmpty():
                tables.write_part(undated.withColumn("reason", F.lit("no_event_time")), self.path("rejects"), batch_id)
            new = rows.where(F.col(self.ts).isNotNull())
            held = tables.read_version(self.spark, self.path("held"), self.source_schema, before=batch_id)
            if new.isEmpty():
                tables.write_version(held, self.path("held"), batch_id)
                return
            result = hold_and_retry(new, held, [lambda df: self.steps(df, current)], self.complete,
                                    self.timeout_seconds, self.action, self.identity, self.ts)
            tables.write_part(result.ready.select(*self.output_schema.fieldNames()), self.path("output"), batch_id)
            tables.write_part(result.alerts.select(*self.output_schema.fieldNames()), self.path("alerts"), batch_id)
            tables.write_version(result.held, self.path("held"), batch_id)
            result.enriched.unpersist()
        finally:
            decoded.unpersist()

    def start(self, stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def output(self) -> DataFrame:
        return tables.read_parts(self.spark, self.path("output"), self.output_schema)

    def rejects(self) -> DataFrame:
        """Source rows without a readable event time, with a reason."""
        return tables.read_parts(self.spark, self.path("rejects"), T.StructType(
            [*self.source_schema.fields, T.StructField("reason", T.StringType())]))

    def alerts(self) -> DataFrame:
        return tables.read_parts(self.spark, self.path("alerts"), self.output_schema)

    def held(self) -> DataFrame:
        return tables.read_version(self.spark, self.path("held"), self.source_schema)

    def _buffer(self, buf: BufferedStream) -> JoinBuffer:
        return JoinBuffer(self.spark, self.path("buffers", buf.name), buf.schema, buf.retention_seconds, self.ts)

    def buffer(self, name: str) -> DataFrame:
        return self._buffer(next(b for b in self.buffers if b.name == name)).read()


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str,
                  before_seconds: int, after_seconds: int, how: str = "inner", delay: str = "1 hour",
                  right_prefix: str = "r_") -> DataFrame:
    """Native stream-stream join of rows whose times lie within an interval.

    A right row joins a left row with equal ``on`` keys when its time lies
    between ``before_seconds`` before and ``after_seconds`` after the left
    row's time. Both sides carry a watermark of ``delay``, which bounds the
    join state; with ``how="left_outer"`` an unmatched left row is emitted
    once the watermark passes its interval. Unlike the buffered join, later
    matches are emitted too and nothing is held for retries. Right columns
    are prefixed with ``right_prefix``.
    """
    renamed = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns])
    lw = left.withWatermark(left_ts, delay)
    rw = renamed.withWatermark(right_prefix + right_ts, delay)
    cond = F.lit(True)
    for k in on:
        cond = cond & (F.col(k) == F.col(right_prefix + k))
    rt, lt = F.col(right_prefix + right_ts), F.col(left_ts)
    cond = cond & (rt >= lt - F.make_dt_interval(secs=F.lit(before_seconds))) & (
        rt <= lt + F.make_dt_interval(secs=F.lit(after_seconds)))
    return lw.join(rw, cond, how)

"""Streaming flows: one consumer of a change topic feeding many flows.

Each micro-batch is decoded once and persisted; every flow then selects its
namespace, types its tuples, runs its steps and writes its sink. State
tables are versioned by batch id (:mod:`changeflow.sinks.tables`), so a
retried batch leaves the same result and a restart resumes from the
streaming checkpoint. A failing flow either fails the batch (the default,
so it is retried) or, when ``on_error="record"``, records its time range,
row count and cause while the other flows continue.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import model
from changeflow.operators.changes import compact, drop_before_images, latest_per_key, mark_active
from changeflow.operators.steps import Step, run_steps
from changeflow.sinks import tables
from changeflow.session import spread
from changeflow.sinks.state import StateTable
from changeflow.operators.monitoring import idle_flow_progress
from changeflow.sources import archive, envelope
from changeflow.streaming.positions import PositionRegister

STATS_SCHEMA = T.StructType([
    T.StructField("flow", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("min_ts", T.TimestampType()),
    T.StructField("max_ts", T.TimestampType()),
])

ERRORS_SCHEMA = T.StructType([
    T.StructField("flow", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("min_ts", T.TimestampType()),
    T.StructField("max_ts", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

REJECTS_SCHEMA = (
    "msg_topic string, msg_partition int, msg_offset bigint, tuple_pos int, namespace string, reason string, "
    "field_names array<string>, cells array<string>"
)


@dataclass
class EnvelopeFlow:
    """A flow from one envelope table to one sink.

    ``table`` is the first four namespace parts (all versions and shards
    feed the flow); ``columns`` maps output columns to Spark types and binds
    cells by field name; ``key`` columns must be non-NULL. ``mode`` is
    ``merge`` (versioned upsert into a state table merged on read and
    compacted every ``compact_every`` batches), ``append`` (every change as a
    new row) or ``custom`` (``sink(rows, batch_id)`` receives the rows).
    ``added`` gives the types of columns that steps add; ``checks`` maps
    reasons for rejecting a change to their conditions.
    """

    name: str
    table: str
    columns: dict[str, str]
    key: list[str]
    protocols: tuple[str, ...] = (model.INITIAL, model.INCREMENT)
    steps: list[Step] = field(default_factory=list)
    mode: str = "merge"
    state_columns: list[str] | None = None
    sink: Callable[[DataFrame, int], None] | None = None
    on_error: str = "fail"
    compact_every: int = 10
    added: dict[str, str] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)


def state_schema(flow: EnvelopeFlow) -> T.StructType:
    """Schema of a merge flow's state table: business columns, version, time, active flag."""
    names, types = flow.state_columns or [c for c in flow.columns if c != model.OP], flow.columns | flow.added
    fields = [T.StructField(c, T.DataType.fromDDL(types[c]) if c in types else T.IntegerType()) for c in names]
    if model.ACTIVE not in names:
        fields.append(T.StructField(model.ACTIVE, T.IntegerType()))
    return T.StructType(fields)


class FlowRunner:
    """Runs envelope flows over micro-batches of raw records.

    Folders under ``root``: ``<flow>/state`` (versions), ``<flow>/rejects``,
    ``<flow>/output`` (append mode), ``stats`` and ``errors`` (parts) and
    ``positions`` (records that earlier batches handled; copies are skipped).
    """

    def __init__(self, spark: SparkSession, flows: Sequence[EnvelopeFlow], root: str):
        self.spark = spark
        self.flows = list(flows)
        self.root = root
        self.register = PositionRegister(spark, f"{root}/positions")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` function)."""
        unseen = self.register.unseen(batch, batch_id)
        decoded = envelope.with_envelope(envelope.with_routing(envelope.dedupe_positions(spread(unseen)))).drop("body")
        decoded = decoded.persist()
        stats, errors = [], []
        try:
            for flow in self.flows:
                try:
                    stats.append(self._run_flow(flow, decoded, batch_id))
                except Exception as exc:
                    # A failing flow fails the batch unless it asks to be recorded.
                    if flow.on_error != "record":
                        raise
                    errors.append(self._error_row(flow, decoded, batch_id, exc))
            stats.append(self._idle_progress(decoded, stats, batch_id))
            combined = stats[0]
            for s in stats[1:]:
                combined = combined.unionByName(s)
            tables.write_part(combined, self.path("stats"), batch_id)
            if errors:
                tables.write_part(self.spark.createDataFrame(errors, ERRORS_SCHEMA), self.path("errors"), batch_id)
            self.register.add(unseen, batch_id)
        finally:
            decoded.unpersist()

    def _tuples(self, flow: EnvelopeFlow, decoded: DataFrame) -> DataFrame:
        chosen = envelope.select_protocols(envelope.select_namespace(decoded, flow.table), flow.protocols)
        return envelope.explode_tuples(chosen.where("readable"))

    def _unreadable(self, flow: EnvelopeFlow, decoded: DataFrame) -> DataFrame:
        """A reject for each message of the flow's table whose body cannot be read."""
        chosen = envelope.select_protocols(envelope.select_namespace(decoded, flow.table), flow.protocols)
        return chosen.where(~F.col("readable")).select(
            *model.POSITION, F.lit(0).alias("tuple_pos"), "namespace", F.lit("unreadable").alias("reason"),
            F.lit(None).cast("array<string>").alias("field_names"), F.lit(None).cast("array<string>").alias("cells"))

    def _run_flow(self, flow: EnvelopeFlow, decoded: DataFrame, batch_id: int) -> DataFrame:
        key = flow.key[0] if flow.key else None
        typed = envelope.bind_strict(self._tuples(flow, decoded), flow.columns, key)
        if len(flow.key) > 1:
            for k in flow.key[1:]:
                typed = typed.withColumn("reason", F.coalesce("reason", F.when(F.col(k).isNull(), F.lit("null_key"))))
        for reason, condition in flow.checks.items():
            typed = typed.withColumn("reason", F.coalesce("reason", F.when(condition, F.lit(reason))))
        typed = typed.persist()
        try:
            unreadable = self._unreadable(flow, decoded)
            if typed.isEmpty():
                # Flows run only when their tables have new rows.
                if not unreadable.isEmpty():
                    tables.write_part(unreadable, self.path(flow.name, "rejects"), batch_id)
                return self.spark.createDataFrame([], STATS_SCHEMA)
            rejects = typed.where(F.col("reason").isNotNull()).select(
                *model.POSITION, "tuple_pos", "namespace", "reason", "field_names", F.col("tuple").alias("cells")
            )
            tables.write_part(rejects.unionByName(unreadable), self.path(flow.name, "rejects"), batch_id)
            accepted = typed.where(F.col("reason").isNull())
            rows = run_steps(accepted.select(*flow.columns), flow.steps)
            if flow.mode == "merge":
                table = self.state_table(flow)
                table.append(mark_active(compact(rows, flow.key)), batch_id)
                if (batch_id + 1) % flow.compact_every == 0:
                    table.compact(batch_id + 1)
            elif flow.mode == "append":
                tables.write_part(rows, self.path(flow.name, "output"), batch_id)
            elif flow.sink is not None:
                flow.sink(rows, batch_id)
            return self._stats(flow, accepted, batch_id)
        finally:
            typed.unpersist()

    def _stats(self, flow: EnvelopeFlow, accepted: DataFrame, batch_id: int) -> DataFrame:
        rows = accepted.groupBy("protocol", "namespace").agg(
            F.count(F.lit(1)).alias("rows"), F.min(model.TS).alias("min_ts"), F.max(model.TS).alias("max_ts")
        ).collect()
        data = [(flow.name, batch_id, r["protocol"], r["namespace"], r["rows"], r["min_ts"], r["max_ts"]) for r in rows]
        return self.spark.createDataFrame(data, STATS_SCHEMA)

    def _idle_progress(self, decoded: DataFrame, stats: list[DataFrame], batch_id: int) -> DataFrame:
        """Zero-count rows for flows whose tables only sent heartbeats in this batch."""
        heartbeats = decoded.where(F.col("readable") & (F.col("protocol") == model.HEARTBEAT)).select(
            envelope.namespace_prefix(F.col("namespace")).alias("namespace"),
            F.array_max(archive.tuple_times(F.col("field_names"), F.col("payload"))).alias("ts"),
        )
        flows = self.spark.createDataFrame([(f.name, f.table) for f in self.flows], "flow string, namespace string")
        active = self.spark.createDataFrame([], "flow string")
        for s in stats:
            active = active.unionByName(s.where(F.col("rows") > 0).select("flow"))
        idle = idle_flow_progress(heartbeats, flows.join(active.distinct(), "flow", "left_anti"),
                                  self.spark.createDataFrame([], "namespace string"))
        return idle.select(
            "flow", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(model.HEARTBEAT).alias("protocol"),
            "namespace", "rows", F.col("heartbeat_ts").alias("min_ts"), F.col("heartbeat_ts").alias("max_ts"),
        )

    def _error_row(self, flow: EnvelopeFlow, decoded: DataFrame, batch_id: int, exc: Exception) -> tuple:
        span = envelope.bind_lenient(self._tuples(flow, decoded), {model.TS: "timestamp"}).agg(
            F.min(model.TS).alias("lo"), F.max(model.TS).alias("hi"), F.count(F.lit(1)).alias("n")
        ).first()
        text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        return (flow.name, batch_id, span["lo"], span["hi"], span["n"], text, datetime.now(timezone.utc))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None):
        """Start the query; ``available_now`` processes what is there and stops."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "30 seconds")
        return writer.start()

    def state_table(self, flow: EnvelopeFlow) -> StateTable:
        return StateTable(self.spark, self.path(flow.name, "state"), flow.key, state_schema(flow))

    def state(self, flow_name: str) -> DataFrame:
        """The current state table of a merge flow."""
        return self.state_table(next(f for f in self.flows if f.name == flow_name)).read()

    def rejects(self, flow_name: str) -> DataFrame:
        """Quarantined changes of a flow with their reasons."""
        return tables.read_parts(self.spark, self.path(flow_name, "rejects"), REJECTS_SCHEMA)

    def redrive(self, flow_name: str, number: int) -> DataFrame:
        """Type the quarantined changes of a merge flow again, leniently, and merge those its state lacks.

        Returns the merged rows. Changes that still have no key, version, time
        or operation, or fail a check of the flow, go to ``unrecoverable`` with
        the reason; ``redrives`` counts recovered, outdated and unrecoverable
        changes. ``number`` identifies the run: a retry with the same number
        merges nothing twice.
        """
        flow = next(f for f in self.flows if f.name == flow_name)
        table, order = self.state_table(flow), [model.ID, model.TS, *model.POSITION, "tuple_pos"]
        typed = envelope.bind_lenient(self.rejects(flow_name).withColumn("tuple", F.col("cells")), flow.columns)
        problem = F.when(F.col("reason") == "unreadable", "unreadable")
        for reason, names in (("null_key", flow.key), ("no_version", [model.ID, model.TS, model.OP])):
            for name in names:
                problem = problem.when(F.col(name).isNull(), reason)
        for reason, condition in flow.checks.items():
            problem = problem.when(condition, reason)
        typed = drop_before_images(typed.withColumn("problem", problem)).persist()
        lost = typed.where("problem IS NOT NULL").select(
            *model.POSITION, "tuple_pos", "namespace", F.col("problem").alias("reason"), "field_names", "cells")
        tables.write_part(lost, self.path(flow_name, "unrecoverable"), number)
        newest = latest_per_key(typed.where("problem IS NULL").select(*flow.columns, *model.POSITION, "tuple_pos"), flow.key, order)
        # Only the stored rows of quarantined keys meet the changes; the state itself is not shuffled for a few of them.
        stored = table.read().join(newest.select(*flow.key), flow.key, "left_semi").select(*flow.key, F.col(model.ID).alias("_stored_id"))
        missing = newest.join(stored, flow.key, "left").where(F.col("_stored_id").isNull() | (F.col("_stored_id") < F.col(model.ID)))
        merged = self.spark.read.schema(table.schema).parquet(
            table.repair(mark_active(run_steps(missing.select(*flow.columns), flow.steps)), number))
        recovered = F.lit(merged.count())
        tables.write_part(typed.agg(
            recovered.alias("recovered"), (F.count_if(F.col("problem").isNull()) - recovered).alias("outdated"),
            F.count("problem").alias("unrecoverable")), self.path(flow_name, "redrives"), number)
        typed.unpersist()
        return merged

    def stats(self) -> DataFrame:
        return tables.read_parts(self.spark, self.path("stats"), STATS_SCHEMA)

    def errors(self) -> DataFrame:
        return tables.read_parts(self.spark, self.path("errors"), ERRORS_SCHEMA)

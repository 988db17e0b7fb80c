"""Reports over flow feedback: statistics, latency, health, offsets, retention.

Feedback tables are append-only and may hold redelivered copies, so every
report first removes exact repeats. All reports are grouped aggregations
(combined map-side) and joins of already-aggregated sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOW = ("stream_id", "sink_namespace")


def seconds_between(later: str, earlier: str) -> Column:
    """Whole seconds between two epoch-millisecond columns, truncated toward zero."""
    return F.expr(f"({later} - {earlier}) div 1000")


LATENCY_INTERVALS = {
    "start_event": ("start_ms", "event_ms"),
    "read_start": ("start_ms", "read_ms"),
    "transform_start": ("transform_ms", "start_ms"),
    "sink_start": ("sink_ms", "start_ms"),
    "done_start": ("done_ms", "start_ms"),
    "done_event": ("done_ms", "event_ms"),
    "done_read": ("done_ms", "read_ms"),
    "sink_transform": ("sink_ms", "transform_ms"),
    "done_sink": ("done_ms", "sink_ms"),
}


def flow_latency(stats: DataFrame) -> DataFrame:
    """Nine whole-second stage intervals and throughput per distinct batch row."""
    rows = stats.dropDuplicates()
    intervals = [seconds_between(a, b).alias(name) for name, (a, b) in LATENCY_INTERVALS.items()]
    out = rows.select("stream_id", "batch_id", "sink_namespace", "feedback_ts", "row_count", *intervals)
    throughput = F.when(F.col("done_read") == 0, F.col("row_count").cast("bigint")).otherwise(
        F.expr("row_count div done_read")
    )
    return out.withColumn("throughput", throughput)


def flow_health(stats: DataFrame, errors: DataFrame) -> DataFrame:
    """Latest processed event time, failed time range and error totals per flow."""
    latest = stats.groupBy(*FLOW).agg(F.max(F.struct("feedback_ts", "event_ms")).alias("_l"))
    latest = latest.select(
        *FLOW,
        F.col("_l.feedback_ts").alias("latest_feedback_ts"),
        F.timestamp_millis(F.col("_l.event_ms")).alias("latest_event_ts"),
    )
    errs = errors.dropDuplicates().groupBy(*FLOW).agg(
        F.min("min_event_ts").alias("err_min_ts"),
        F.max("max_event_ts").alias("err_max_ts"),
        F.sum("error_count").cast("bigint").alias("error_total"),
        F.count(F.lit(1)).alias("error_rows"),
    )
    joined = latest.join(errs, list(FLOW), "full_outer")
    return joined.select(
        *FLOW,
        "latest_feedback_ts",
        "latest_event_ts",
        "err_min_ts",
        "err_max_ts",
        F.coalesce("error_total", F.lit(0).cast("bigint")).alias("error_total"),
        F.coalesce("error_rows", F.lit(0).cast("bigint")).alias("error_rows"),
    )


def offset_pairs(offsets: DataFrame) -> DataFrame:
    """One row per well-formed ``partition:offset`` pair of each feedback row."""
    pairs = offsets.select(
        "stream_id", "topic_name", "feedback_ts",
        F.explode(F.split(F.col("partition_offsets"), ",")).alias("_pair"),
    )
    parts = F.split(F.trim(F.col("_pair")), ":")
    part_text = F.trim(F.get(parts, 0))
    offset_text = F.trim(F.get(parts, 1))
    good = (F.size(parts) == 2) & part_text.rlike(r"^-?[0-9]+$") & offset_text.rlike(r"^-?[0-9]+$")
    return pairs.where(good).select(
        "stream_id", "topic_name", "feedback_ts",
        part_text.try_cast("int").alias("partition"),
        offset_text.try_cast("bigint").alias("offset"),
    ).where(F.col("partition").isNotNull() & F.col("offset").isNotNull())


def stream_progress(offsets: DataFrame) -> DataFrame:
    """Latest consumed offset per stream, topic and partition."""
    latest = offset_pairs(offsets).groupBy("stream_id", "topic_name", "partition").agg(
        F.max(F.struct("feedback_ts", "offset")).alias("_l")
    )
    return latest.select(
        "stream_id", "topic_name", "partition",
        F.col("_l.offset").alias("latest_offset"),
        F.col("_l.feedback_ts").alias("feedback_ts"),
    )


def expire_history(df: DataFrame, cutoff, keys: Sequence[str] = FLOW, ts: str = "feedback_ts") -> DataFrame:
    """Drop rows older than ``cutoff``, keeping each key's latest rows when all are older."""
    rows = df.dropDuplicates()
    cut = F.lit(cutoff).cast("timestamp")
    newest = rows.groupBy(*keys).agg(F.max(ts).alias("_newest"))
    joined = rows.join(newest, list(keys), "inner")
    keep = (F.col(ts) >= cut) | ((F.col("_newest") < cut) & (F.col(ts) == F.col("_newest")))
    return joined.where(keep).select(*df.columns)


def reconcile(source: DataFrame, sink: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys that differ between source and sink: ``missing``, ``unexpected`` or ``mismatch``.

    Strings are compared trimmed, fractional numbers rounded to three places,
    timestamps to the second; NULL equals NULL.
    """
    types = {f.name: f.dataType.typeName() for f in source.schema.fields}

    def norm(df: DataFrame) -> DataFrame:
        cols = []
        for c in compare:
            t = types[c]
            if t == "string":
                cols.append(F.trim(F.col(c)).alias(c))
            elif t in ("decimal", "double", "float"):
                cols.append(F.round(F.col(c), 3).alias(c))
            elif t == "timestamp":
                cols.append(F.date_trunc("second", F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*keys, *cols)

    s = norm(source).withColumn("_in_source", F.lit(True))
    k = norm(sink).select(*keys, *[F.col(c).alias(f"_sink_{c}") for c in compare]).withColumn("_in_sink", F.lit(True))
    joined = s.join(k, list(keys), "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_sink_{c}"))
    status = (
        F.when(F.col("_in_sink").isNull(), F.lit("missing"))
        .when(F.col("_in_source").isNull(), F.lit("unexpected"))
        .when(~same, F.lit("mismatch"))
    )
    return joined.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


def idle_flow_progress(control: DataFrame, flows: DataFrame, active: DataFrame) -> DataFrame:
    """Zero-count progress rows for flows whose source only sent control messages.

    ``control`` has ``namespace`` and ``ts`` of heartbeats; ``flows`` maps
    ``flow`` to its source ``namespace``; ``active`` lists namespaces that
    had data in the same batch. Each idle flow gets one row with its newest
    heartbeat time and a row count of 0, so it shows it is alive.
    """
    beats = control.groupBy("namespace").agg(F.max("ts").alias("heartbeat_ts"))
    idle = flows.join(beats, "namespace", "inner").join(active.select("namespace").distinct(), "namespace", "left_anti")
    return idle.select("flow", "namespace", "heartbeat_ts", F.lit(0).cast("bigint").alias("rows"))

"""Jobs over the raw change topic (envelope messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import model
from changeflow.functions.times import parse_dash_datetime, parse_datetime_cell
from changeflow.model import ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators.replay import Job, run_job
from changeflow.operators.routing import count_matching
from changeflow.plans.config import ACCOUNT_ENVELOPE_COLUMNS, ACCOUNT_TABLE, TXN_COLUMNS, TXN_TABLE, load
from changeflow.session import run_folder
from changeflow.sinks.tables import write_new
from changeflow.sources import archive, envelope

NAMESPACE_GLOBS = ["mysql.core01.bank.*", "*.crm.contact.*", "postgresql.shop03.shop.order_*.1.*"]
TXN_REPLAY_WINDOW = ("2024-03-08 00:00:00", "2024-03-14 23:59:59.999")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "envelope_messages")


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol, namespace and kind (data, control, invalid) of every distinct record."""
    return envelope.classify_messages(messages(spark, data_dir))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payload tuple, cells bound to their field names."""
    return envelope.decode_envelopes(messages(spark, data_dir))


def discover_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct envelope schemas per protocol and namespace with message counts."""
    return envelope.discover_schemas(messages(spark, data_dir))


def account_changes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed account changes of the topic, with a ``reason`` for rejects."""
    return envelope.strict_changes(messages(spark, data_dir), ACCOUNT_TABLE, ACCOUNT_ENVELOPE_COLUMNS, "account_id")


def cast_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes a strict decode rejects, per namespace version and reason."""
    return envelope.reject_counts(messages(spark, data_dir), ACCOUNT_TABLE, ACCOUNT_ENVELOPE_COLUMNS, "account_id")


def txn_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently typed transaction tuples (every distinct tuple kept)."""
    return envelope.lenient_changes(messages(spark, data_dir), TXN_TABLE, TXN_COLUMNS)


def cast_txn_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction tuples typed leniently: trimmed, bad values as NULL, every row kept."""
    return txn_tuples(spark, data_dir).select(*model.POSITION, F.col("tuple_pos").cast("int"), *TXN_COLUMNS)


def namespace_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuple count and event-time range per protocol and namespace of data messages."""
    routed = envelope.with_routing(messages(spark, data_dir)).where("readable")
    data = routed.where(F.col("body_protocol").isin(*model.DATA_PROTOCOLS))
    tuples = envelope.explode_tuples(envelope.with_envelope(data))
    ts_cell = F.element_at(envelope.cell_map(F.col("field_names"), F.col("tuple")), F.lit(TS))
    narrow = envelope.dedupe_positions(tuples.select(
        *model.POSITION, "tuple_pos", F.col("body_protocol").alias("protocol"),
        F.col("body_namespace").alias("namespace"), parse_dash_datetime(ts_cell).alias("ts"),
    ), ("tuple_pos",))
    return narrow.groupBy("protocol", "namespace").agg(
        F.count(F.lit(1)).alias("tuples"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    )


def normalize_datetime_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every datetime-typed cell parsed from dash, slash or compact text."""
    routed = envelope.with_routing(messages(spark, data_dir)).where("readable")
    tuples = envelope.explode_tuples(envelope.with_envelope(routed))
    n = F.least(F.size("field_names"), F.coalesce(F.size("tuple"), F.lit(0)))
    cells = F.arrays_zip(F.slice("field_names", 1, n).alias("field"), F.slice("field_types", 1, n).alias("type"),
                         F.slice(F.coalesce("tuple", F.array().cast("array<string>")), 1, n).alias("raw"))
    exploded = tuples.select(*model.POSITION, F.col("tuple_pos").cast("int"), F.inline(cells))
    cells_out = exploded.where(F.col("type") == "datetime").select(
        *model.POSITION, "tuple_pos", "field", "raw", parse_datetime_cell(F.col("raw")).alias("parsed")
    )
    return envelope.dedupe_positions(cells_out, ("tuple_pos", "field"))


def match_namespace_globs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which namespaces the subscription globs select, and by how many patterns."""
    # Copies share their namespace, so the distinct namespace set needs no copy removal.
    routed = envelope.with_routing(messages(spark, data_dir))
    keyed = F.col("msg_key").isNotNull() & (F.col("msg_key") != "")
    names = routed.where(F.col("readable") | keyed).select("namespace").where(F.col("namespace").isNotNull()).distinct()
    counted = names.withColumn("patterns", count_matching(F.col("namespace"), NAMESPACE_GLOBS).cast("int"))
    return counted.select("namespace", (F.col("patterns") > 0).alias("matched"), "patterns")


def heartbeat_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress rows from heartbeat and termination messages per namespace."""
    routed = envelope.with_routing(messages(spark, data_dir)).where("readable")
    control = routed.where(F.col("protocol").isin(model.HEARTBEAT, model.INCREMENT_END))
    enveloped = envelope.with_envelope(control)
    times = F.filter(archive.tuple_times(F.col("field_names"), F.col("payload"), millis=False), lambda t: t.isNotNull())
    per_msg = envelope.dedupe_positions(enveloped.select(
        *model.POSITION, "namespace", "protocol", F.array_min(times).alias("lo"), F.array_max(times).alias("hi")
    ))
    return per_msg.groupBy("namespace", "protocol").agg(
        F.count(F.lit(1)).alias("messages"), F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts")
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and event-time range per archive unit of the topic."""
    rows = archive.archive_rows(messages(spark, data_dir), dedupe=False)
    narrow = envelope.dedupe_positions(rows.select(*model.POSITION, *archive.UNIT, "min_ts", "max_ts"))
    return archive.manifest(narrow)


def txn_daily_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live version of each transaction, totalled per posting day and currency."""
    rows = txn_tuples(spark, data_dir).select(*TXN_COLUMNS)
    latest = ch.compact(rows.where(F.col(ID).isNotNull()), ["txn_id"], order=(ID, TS))
    live = latest.where(~F.coalesce(ch.op_is(model.DELETE), F.lit(False)))
    return live.groupBy(F.to_date("posted_at").alias("posted_day"), "currency").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(38,18)").alias("amount_total"),
    )


def txn_replay_with_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of a window with each account's latest live state as of the window end.

    The result is written to a new Parquet folder and read back.
    """
    start, end = TXN_REPLAY_WINDOW
    txns = ch.drop_before_images(txn_tuples(spark, data_dir))
    txns = ch.between_times(txns, start, end)
    accounts = account_changes_strict(spark, data_dir).where(F.col("reason").isNull())
    accounts = accounts.where(F.col(TS) <= F.lit(end).cast("timestamp"))
    live = ch.snapshot(accounts.select(*ACCOUNT_ENVELOPE_COLUMNS), ["account_id"])
    joined = txns.select(*model.POSITION, F.col("tuple_pos").cast("int"), "txn_id", "account_id", "amount").join(
        live.select("account_id", "owner_name", "branch_code", "status"), "account_id", "left"
    )
    out = joined.select(*model.POSITION, "tuple_pos", "txn_id", "account_id", "amount", "owner_name", "branch_code", "status")
    path = write_new(out, run_folder(spark, "txn_replay_with_account_lookup"))
    return spark.read.parquet(path)


def archive_replay_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived account messages over a window into a latest-live snapshot folder.

    The topic is first archived (as the archive stream stores it); the replay
    job's source skips archived files outside the window and decodes
    strictly, a snapshot step keeps the latest live row per account, and the
    sink writes a new Parquet folder (failing if it exists).
    """
    start, end = "2024-03-01 00:00:00", "2024-03-15 23:59:59.999"
    root = run_folder(spark, "archive_replay_snapshot_job")
    stored = archive.Archive(spark, f"{root}/archive")
    stored.append(archive.archive_rows(messages(spark, data_dir)), 0)

    def source(session: SparkSession, lo: str, hi: str) -> DataFrame:
        routed = envelope.with_routing(stored.read(ACCOUNT_TABLE, lo, hi).select(*model.MESSAGE_COLUMNS))
        typed = envelope.bind_strict(envelope.explode_tuples(envelope.with_envelope(routed)),
                                     ACCOUNT_ENVELOPE_COLUMNS, "account_id")
        return typed.where(F.col("reason").isNull()).select(*ACCOUNT_ENVELOPE_COLUMNS)

    job = Job(
        source=source, start=start, end=end, snapshot_keys=["account_id"],
        steps=[lambda df: df.select("account_id", "owner_id", "owner_name", "branch_code", "balance", "status",
                                    "opened_on", ID, TS, OP)],
        sink=lambda df: write_new(df, f"{root}/snapshot"),
    )
    shaped, path = run_job(spark, job)
    return spark.read.schema(shaped.schema).parquet(path)


LATE_AFTER_SECONDS = 3600


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and arrival day: data tuples, late tuples and the worst lateness.

    A tuple is late when its event time trails the record's broker time by
    more than an hour. Late rows are never dropped by the merges (versions
    settle them); this report shows which producers deliver late and by how
    much, so retention and hold timeouts can be sized.
    """
    routed = envelope.with_routing(messages(spark, data_dir)).where("readable")
    data = routed.where(F.col("protocol").isin(*model.DATA_PROTOCOLS))
    enveloped = envelope.with_envelope(data)
    times = archive.tuple_times(F.col("field_names"), F.col("payload"), millis=False)
    per_tuple = enveloped.select(
        *model.POSITION, envelope.namespace_prefix(F.col("namespace")).alias("ns_table"),
        F.to_date("msg_ts").alias("arrival_date"), "msg_ts", F.posexplode(times).alias("tuple_pos", "event_ts"),
    )
    narrow = envelope.dedupe_positions(per_tuple, ("tuple_pos",))
    lateness = F.unix_micros(F.col("msg_ts")) - F.unix_micros(F.col("event_ts"))
    late = lateness > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return narrow.groupBy("ns_table", "arrival_date").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.count(F.when(late, F.lit(1))).alias("late_tuples"),
        (F.max(lateness) / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
    )


def envelope_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol and namespace: data tuples, short tuples and tuples with a bad cell.

    Cells are checked against the types each message declares, with the
    strict rules of the merge flows, for every producer at once; unreadable
    bodies are counted per namespace taken from the key. One pass over the
    topic: an unreadable record becomes one row, a readable one a row per
    tuple. It shows which producers send data strict flows would quarantine.
    """
    routed = envelope.with_routing(messages(spark, data_dir))
    enveloped = envelope.with_envelope(routed.where(F.col("protocol").isin(*model.DATA_PROTOCOLS)))
    no_tuple = F.array(F.struct(F.lit(None).cast("array<string>").alias("tuple")))
    elements = F.when(F.col("readable"), F.coalesce("payload", F.array().cast(envelope.PAYLOAD_TYPE))).otherwise(no_tuple)
    rows = enveloped.select(
        *model.POSITION, "protocol", "namespace", "readable", "field_names", "field_types",
        F.posexplode(elements).alias("tuple_pos", "_element"),
    ).withColumn("tuple", F.col("_element.tuple"))
    names, types, cells = F.col("field_names"), F.col("field_types"), F.col("tuple")
    short = F.coalesce(F.size(cells), F.lit(0)) < F.size(names)
    ok = F.forall(F.zip_with(types, F.slice(F.coalesce(cells, F.array().cast("array<string>")), 1, F.size(names)),
                             envelope.strict_cell_ok), lambda x: x)
    checked = envelope.dedupe_positions(rows.select(
        *model.POSITION, "tuple_pos", "protocol", "namespace", "readable",
        F.coalesce(short, F.lit(False)).alias("short"), F.coalesce(~ok, F.lit(False)).alias("bad"),
    ), ("tuple_pos",))
    readable = F.col("readable")
    return checked.groupBy("protocol", "namespace").agg(
        F.count(F.when(readable, F.lit(1))).alias("tuples"),
        F.count(F.when(readable & F.col("short"), F.lit(1))).alias("short_tuples"),
        F.count(F.when(readable & ~F.col("short") & F.col("bad"), F.lit(1))).alias("bad_cell_tuples"),
        F.count(F.when(~readable, F.lit(1))).alias("unreadable_messages"),
    )


def schema_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each table's schemas were in use: per table, version and field list, first and last arrival.

    Tables are the first four namespace parts (key, else body); field lists
    are the declared names and types in message order. Overlapping periods of
    two field lists for one version point at producers that disagree.
    """
    routed = envelope.with_routing(messages(spark, data_dir)).where("readable")
    data = envelope.with_envelope(routed.where(F.col("protocol").isin(*model.DATA_PROTOCOLS)))
    narrow = envelope.dedupe_positions(data.select(
        *model.POSITION, "msg_ts",
        envelope.namespace_prefix(F.col("namespace")).alias("ns_table"),
        envelope.namespace_part(F.col("namespace"), 4).alias("ns_version"),
        "field_names", "field_types",
    ))
    return narrow.groupBy("ns_table", "ns_version", "field_names", "field_types").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen"),
    )

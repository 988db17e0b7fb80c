"""Streaming jobs over the change topics.

Each job streams its input with a declared schema, runs to the end of the
available input (``availableNow``) and returns what it wrote, read back.
Checkpoints and outputs live in a new folder under the session's shared
checkpoint folder, so a rerun of the same folder would resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import model
from changeflow.functions.values import is_json_object, nest_json, select_json
from changeflow.model import ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators import lookup as lk
from changeflow.operators import routing, steps
from changeflow.plans import users
from changeflow.plans.config import (
    ACCOUNT_ENVELOPE_COLUMNS, ACCOUNT_STATE_COLUMNS, ACCOUNT_TABLE, CARD_COLUMNS, CARD_TABLE, PRODUCT_COLUMNS,
    PRODUCT_TABLE, TXN_COLUMNS, TXN_TABLE, load,
)
from changeflow.session import prepare, run_folder, spread
from changeflow.sinks import tables
from changeflow.sinks.state import StateTable
from changeflow.sources import archive, envelope
from changeflow.streaming import sources
from changeflow.streaming.flows import EnvelopeFlow, FlowRunner
from changeflow.streaming.joins import BufferedJoinRunner, BufferedStream
from changeflow.streaming.positions import append_once
from changeflow.streaming.totals import GroupTotals

ACCOUNT_CHANGES_SCHEMA = (
    "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, ums_uid_ string, account_id bigint, owner_id bigint, "
    "owner_name string, branch_code string, balance decimal(18,2), status string, note string, opened_on date, "
    "updated_at timestamp"
)


def _schema(ddl: str) -> T.StructType:
    """Parse a DDL schema (needs an active session)."""
    return T.DataType.fromDDL(ddl)


def _envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.message_file_stream(prepare(spark), data_dir, "envelope_messages.parquet")


def _custom_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.message_file_stream(prepare(spark), data_dir, "custom_messages.parquet")


def account_flow(**kw) -> EnvelopeFlow:
    """Versioned merge of account envelopes into the current-state table."""
    return EnvelopeFlow(name="account", table=ACCOUNT_TABLE, columns=ACCOUNT_ENVELOPE_COLUMNS, key=["account_id"],
                        state_columns=ACCOUNT_STATE_COLUMNS, **kw)


def account_envelope_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream account envelopes, quarantine rejects and merge into a soft-delete state table."""
    root = run_folder(spark, "account_envelope_stream_merge")
    runner = FlowRunner(spark, [account_flow()], root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.state("account")


def quarantine_redrive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the account changes that the strict merge rejected and deliver those its state still lacks."""
    root = run_folder(spark, "quarantine_redrive_job")
    runner = FlowRunner(spark, [account_flow()], root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.redrive("account", 0)


def branch_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each branch's live accounts and their total balance current as account changes arrive."""
    root = run_folder(spark, "branch_balance_stream")
    totals = GroupTotals(spark, root, "account_id", "branch_code", "balance", _schema(ACCOUNT_CHANGES_SCHEMA))
    stream = sources.file_stream(prepare(spark), data_dir, "account_changes.parquet", ACCOUNT_CHANGES_SCHEMA)
    (stream.writeStream.foreachBatch(totals.process).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return totals.current().select("branch_code", F.col("rows").alias("accounts"), F.col("total").alias("balance_total"))


# Reference SQL (DuckDB, tables as views of the same names) stating the totals
# once every change is read; the tests compare the stream with it.
BRANCH_BALANCE_STREAM_SQL = """
WITH newest AS (
    SELECT *, lower(coalesce(ums_op_, '')) = 'd' AS deleted FROM account_changes
    WHERE lower(coalesce(ums_op_, '')) <> 'b' AND account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY ums_id_ DESC NULLS LAST, ums_ts_ DESC NULLS LAST, deleted DESC,
        balance DESC NULLS LAST, branch_code DESC NULLS LAST) = 1)
SELECT branch_code, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance_total
FROM newest WHERE NOT deleted GROUP BY branch_code
"""


def custom_json_stream_merge(spark: SparkSession, data_dir: str, compact_every: int = 10) -> DataFrame:
    """Stream user JSON messages, flatten by mapping and merge by version per user."""
    root = run_folder(spark, "custom_json_stream_merge")
    state = StateTable(spark, f"{root}/state", ["user_id"], users.USER_STATE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = users.user_changes(batch)
        tables.write_part(rejects, f"{root}/rejects", batch_id)
        state.append(ch.mark_active(ch.compact(rows, ["user_id"])), batch_id)
        if (batch_id + 1) % compact_every == 0:
            state.compact(batch_id + 1)

    query = (_custom_stream(spark, data_dir).writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return state.read()


CONTACTS_SCHEMA = (
    "msg_topic string, msg_partition int, msg_offset bigint, contact_pos int, user_id bigint, contact_name string, "
    "contact_phones array<string>, ums_id_ bigint, ums_ts_ timestamp, ums_op_ string"
)


def custom_json_contacts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user JSON messages and append one row per contact to a folder."""
    root = run_folder(spark, "custom_json_contacts_append")
    append_once(_custom_stream(spark, data_dir), root, lambda batch, batch_id: tables.write_part(
        users.contact_rows(batch), f"{root}/output", batch_id)).awaitTermination()
    return tables.read_parts(spark, f"{root}/output", CONTACTS_SCHEMA)


def archive_topic(spark: SparkSession, stream: DataFrame, root: str) -> archive.Archive:
    """Archive the initial and increment messages that a stream holds, each record once."""
    stored = archive.Archive(spark, f"{root}/archive")
    append_once(stream, root, lambda batch, batch_id: stored.append(
        archive.archive_rows(spread(batch)), batch_id)).awaitTermination()
    return stored


def envelope_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw initial and increment messages by table, version, protocol, validity and day."""
    root = run_folder(spark, "envelope_archive_stream")
    stored = archive_topic(spark, _envelope_stream(spark, data_dir), root)
    return stored.open(stored.index()).select(*archive.UNIT, *model.POSITION, "msg_key", "msg_value", "min_ts", "max_ts")


ROUTED_SCHEMA = (
    "msg_topic string, msg_partition int, msg_offset bigint, route_id int, out_topic string, out_key string, out_value string"
)


def namespace_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each message to every configured target topic with rewritten key and namespace."""
    root = run_folder(spark, "namespace_route_stream")
    routes = load(spark, data_dir, "routes")

    def store(batch: DataFrame, batch_id: int) -> None:
        routed = envelope.with_routing(envelope.dedupe_positions(spread(batch))).where("readable").drop("body")
        out = routing.route_messages(routed, routes).select(*model.POSITION, "route_id", "out_topic", "out_key", "out_value")
        tables.write_part(out, f"{root}/topics", batch_id, partition_by=["out_topic"])

    append_once(_envelope_stream(spark, data_dir), root, store).awaitTermination()
    return tables.read_parts(spark, f"{root}/topics", ROUTED_SCHEMA)


USER_ROUTES = [
    (1, "kafka.bus01.app.user_profile", "dc_east_app", "dc_east.bus01r.app.user_profile.*.*.*"),
    (2, "kafka.bus01.app.user_profile", "audit_app", "audit.bus01.app.user_profile.*.*.*"),
]


def custom_json_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each user message to every target topic with a new key and the body untouched.

    The bodies name no table, so messages without a key are kept apart.
    """
    root = run_folder(spark, "custom_json_route_stream")
    routes = spark.createDataFrame(USER_ROUTES, "route_id int, source_namespace string, target_topic string, target_namespace string")

    def store(batch: DataFrame, batch_id: int) -> None:
        messages = envelope.dedupe_positions(batch)
        keyed = F.coalesce(F.trim("msg_key") != "", F.lit(False))
        routed = routing.route_messages(envelope.with_routing(messages.where(keyed)).drop("body"), routes, rename_body=False)
        out = routed.select(*model.POSITION, "route_id", "out_topic", "out_key", "out_value")
        tables.write_part(out, f"{root}/topics", batch_id, partition_by=["out_topic"])
        tables.write_part(messages.where(~keyed), f"{root}/without_key", batch_id)

    append_once(_custom_stream(spark, data_dir), root, store).awaitTermination()
    return tables.read_parts(spark, f"{root}/topics", ROUTED_SCHEMA)


def owner_lookup_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream account changes, left-join owners by id and name, append to a sink folder."""
    root = run_folder(spark, "owner_lookup_enrich_stream")
    stream = sources.file_stream(prepare(spark), data_dir, "account_changes.parquet", ACCOUNT_CHANGES_SCHEMA)
    owners = load(spark, data_dir, "account_owners")
    enriched = lk.lookup(ch.drop_before_images(stream), owners, ["owner_id", "owner_name"], ["city", "age", "tier"])
    out = enriched.select(ID, TS, OP, "account_id", "owner_id", "owner_name", "balance", "city", "age", "tier")
    query = (out.writeStream.format("parquet").option("path", f"{root}/output")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/output")


# ------------------------------------------------------------ fan-out flows

def fanout_flows() -> list[EnvelopeFlow]:
    """Flows fed by one decode of the core-banking topic."""
    return [
        account_flow(),
        EnvelopeFlow(name="card", table=CARD_TABLE, columns=CARD_COLUMNS, key=["card_id"]),
        EnvelopeFlow(name="account_txn", table=TXN_TABLE, columns=TXN_COLUMNS, key=["txn_id"], mode="append",
                     steps=[lambda df: ch.drop_before_images(df)]),
    ]


def multi_flow_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream decoded once feeding account, card and transaction flows; returns per-flow statistics."""
    root = run_folder(spark, "multi_flow_fanout")
    runner = FlowRunner(spark, fanout_flows(), root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.stats()


def flow_error_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows that record a failing batch (time range, rows, cause) while others continue.

    The ``account_closing`` flow asks for an output field the account
    envelopes do not carry, so each of its batches fails and is recorded;
    the account flow still merges its batches.
    """
    root = run_folder(spark, "flow_error_capture")
    broken = EnvelopeFlow(
        name="account_closing", table=ACCOUNT_TABLE, columns=ACCOUNT_ENVELOPE_COLUMNS, key=["account_id"],
        mode="append", on_error="record",
        steps=[lambda df: steps.project_output(df, ["account_id", "closed_on"])],
    )
    runner = FlowRunner(spark, [account_flow(on_error="record"), broken], root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.errors()


def product_document(changes: DataFrame) -> DataFrame:
    """Replace the columns of product changes by one JSON document of their declared fields."""
    doc = nest_json({"sku": "sku", "title": "title", "price": "price", "attrs": select_json(F.col("attrs"), ["color", "size"])})
    return changes.select(ID, TS, OP, "sku", doc.alias("doc"))


def product_flow() -> EnvelopeFlow:
    """Versioned merge of product changes into catalogue documents."""
    attrs = F.col("attrs")
    return EnvelopeFlow(
        name="product", table=PRODUCT_TABLE, columns=PRODUCT_COLUMNS, key=["sku"], steps=[product_document],
        state_columns=["sku", "doc", ID, TS, model.ACTIVE], added={"doc": "string"},
        checks={"attrs_no_object": attrs.isNotNull() & ~is_json_object(attrs)})


def product_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one nested catalogue document per product, replaced by newer versions only."""
    root = run_folder(spark, "product_documents_stream")
    runner = FlowRunner(spark, [product_flow()], root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.state("product")


# ------------------------------------------------------------- stream joins

TXN_SOURCE_DDL = (
    "msg_topic string, msg_partition int, msg_offset bigint, tuple_pos int, "
    + ", ".join(f"{n} {t}" for n, t in TXN_COLUMNS.items())
)
ACCOUNT_BUFFER_DDL = ", ".join(f"{n} {t}" for n, t in ACCOUNT_ENVELOPE_COLUMNS.items())
CARD_BUFFER_DDL = ", ".join(f"{n} {t}" for n, t in CARD_COLUMNS.items())
TXN_JOIN_OUTPUT_DDL = (
    "msg_topic string, msg_partition int, msg_offset bigint, tuple_pos int, txn_id bigint, account_id bigint, "
    "amount decimal(38,18), ums_ts_ timestamp, owner_name string, branch_code string, status string"
)
RETENTION_SECONDS = 2 * 24 * 3600
TIMEOUT_SECONDS = 6 * 3600


def _decode(batch: DataFrame) -> DataFrame:
    return envelope.with_envelope(envelope.with_routing(envelope.dedupe_positions(batch))).drop("body").where("readable")


def _accounts(decoded: DataFrame) -> DataFrame:
    chosen = envelope.select_protocols(envelope.select_namespace(decoded, ACCOUNT_TABLE), (model.INITIAL, model.INCREMENT))
    typed = envelope.bind_strict(envelope.explode_tuples(chosen), ACCOUNT_ENVELOPE_COLUMNS, "account_id")
    return ch.drop_before_images(typed.where(F.col("reason").isNull()).select(*ACCOUNT_ENVELOPE_COLUMNS))


def _cards(decoded: DataFrame) -> DataFrame:
    chosen = envelope.select_protocols(envelope.select_namespace(decoded, CARD_TABLE), (model.INITIAL, model.INCREMENT))
    typed = envelope.bind_strict(envelope.explode_tuples(chosen), CARD_COLUMNS, "card_id")
    return ch.drop_before_images(typed.where(F.col("reason").isNull()).select(*CARD_COLUMNS))


def _txns(decoded: DataFrame) -> DataFrame:
    chosen = envelope.select_protocols(envelope.select_namespace(decoded, TXN_TABLE), (model.INITIAL, model.INCREMENT))
    typed = envelope.bind_lenient(envelope.explode_tuples(chosen), TXN_COLUMNS)
    return ch.drop_before_images(typed.select(*model.POSITION, F.col("tuple_pos").cast("int"), *TXN_COLUMNS))


def _join_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    live = ch.snapshot(accounts, ["account_id"]).select(
        "account_id", "owner_name", "branch_code", "status", F.lit(True).alias("_matched")
    )
    return txns.join(live, "account_id", "left")


def _txn_runner(spark: SparkSession, root: str, steps_fn, buffers) -> BufferedJoinRunner:
    return BufferedJoinRunner(
        spark=spark, root=root, decode=_decode, buffers=buffers, source=_txns, source_schema=_schema(TXN_SOURCE_DDL),
        identity=["msg_topic", "msg_partition", "msg_offset", "tuple_pos"], steps=steps_fn,
        complete=F.col("_matched"), output_schema=_schema(TXN_JOIN_OUTPUT_DDL), timeout_seconds=TIMEOUT_SECONDS, action="send",
    )


def _account_buffer() -> BufferedStream:
    return BufferedStream("accounts", _accounts, _schema(ACCOUNT_BUFFER_DDL), RETENTION_SECONDS)


def _run_txn_join(spark: SparkSession, data_dir: str, name: str, steps_fn, buffers) -> BufferedJoinRunner:
    root = run_folder(spark, name)
    runner = _txn_runner(spark, root, steps_fn, buffers)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner


def txn_account_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions joined to buffered account rows; unmatched ones held until a timeout, then sent."""
    runner = _run_txn_join(
        spark, data_dir, "txn_account_stream_join",
        lambda df, bufs: _join_accounts(df, bufs["accounts"]), [_account_buffer()],
    )
    return runner.output()


def stream_buffer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buffered account stream after eviction of rows older than the horizon minus retention."""
    runner = _run_txn_join(
        spark, data_dir, "stream_buffer_retention",
        lambda df, bufs: _join_accounts(df, bufs["accounts"]), [_account_buffer()],
    )
    return runner.buffer("accounts")


CARD_JOIN_OUTPUT_DDL = (
    "account_id bigint, owner_name string, branch_code string, status string, card_id bigint, card_type string, "
    "card_active boolean, card_ums_id bigint, card_ums_ts timestamp, matched boolean"
)


def card_account_runner(spark: SparkSession, root: str) -> BufferedJoinRunner:
    """Card changes of a batch joined to all retained live accounts, which come out with or without one."""

    def join(cards: DataFrame, buffers: dict) -> DataFrame:
        accounts = ch.snapshot(buffers["accounts"], ["account_id"]).select("account_id", "owner_name", "branch_code", "status")
        changed = cards.select("account_id", "card_id", "card_type", F.col("active").alias("card_active"),
                               F.col(ID).alias("card_ums_id"), F.col(TS).alias("card_ums_ts"), TS)
        return changed.join(accounts, "account_id", "right").withColumn("matched", F.col("card_ums_id").isNotNull())

    return BufferedJoinRunner(
        spark=spark, root=root, decode=_decode, buffers=[_account_buffer()], source=_cards,
        source_schema=_schema(CARD_BUFFER_DDL), identity=["account_id"], steps=join, complete=F.lit(True),
        output_schema=_schema(CARD_JOIN_OUTPUT_DDL))


def card_account_right_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join of each batch's card changes to the retained accounts.

    Every retained live account comes out with each of its card changes in the
    batch, or once with ``matched`` false if it has none. Changes of cards
    whose account is not retained are left out.
    """
    root = run_folder(spark, "card_account_right_join_stream")
    runner = card_account_runner(spark, root)
    runner.start(_envelope_stream(spark, data_dir), f"{root}/checkpoint").awaitTermination()
    return runner.output()


LOOKUP_SQL = """
SELECT a.account_id, a.owner_name, a.branch_code,
       concat(a.status, '/', CAST(count(c.card_id) AS STRING), ' cards') AS status
FROM accounts a LEFT JOIN cards c ON c.account_id = a.account_id AND c.active
GROUP BY a.account_id, a.owner_name, a.branch_code, a.status
"""


def multi_stream_sql_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions joined to a SQL query over buffered account and card streams."""

    def lookup_side(txns: DataFrame, bufs: dict) -> DataFrame:
        ch.snapshot(bufs["accounts"], ["account_id"]).createOrReplaceTempView("accounts")
        ch.snapshot(bufs["cards"], ["card_id"]).createOrReplaceTempView("cards")
        side = spark.sql(LOOKUP_SQL).withColumn("_matched", F.lit(True))
        return txns.join(side, "account_id", "left")

    buffers = [_account_buffer(), BufferedStream("cards", _cards, _schema(CARD_BUFFER_DDL), RETENTION_SECONDS)]
    runner = _run_txn_join(spark, data_dir, "multi_stream_sql_lookup", lookup_side, buffers)
    return runner.output()


HOLD_OUTPUT_DDL = (
    "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, ums_uid_ string, account_id bigint, owner_id bigint, "
    "owner_name string, tier string"
)


def hold_and_retry_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes enriched with owners; rows whose owner is missing are held, then alerted on timeout.

    Returns emitted rows (``emitted``), alerts (``alerted``) and rows still
    held (``held``) in one table with a ``state`` column.
    """
    root = run_folder(spark, "hold_and_retry_timeout")
    owners = load(spark, data_dir, "account_owners")
    source_schema = _schema(ACCOUNT_CHANGES_SCHEMA)

    def enrich(rows: DataFrame, _bufs: dict) -> DataFrame:
        return lk.lookup(rows, owners.withColumn("_matched", F.lit(True)), ["owner_id", "owner_name"], ["tier", "_matched"])

    runner = BufferedJoinRunner(
        spark=spark, root=root, decode=lambda b: b, buffers=[], source=lambda b: ch.drop_before_images(b),
        source_schema=source_schema, identity=source_schema.fieldNames(), steps=enrich,
        complete=F.col("_matched"), output_schema=_schema(HOLD_OUTPUT_DDL), timeout_seconds=24 * 3600, action="alert",
    )
    stream = sources.file_stream(prepare(spark), data_dir, "account_changes.parquet", ACCOUNT_CHANGES_SCHEMA)
    runner.start(stream, f"{root}/checkpoint").awaitTermination()
    held = runner.held().withColumn("tier", F.lit(None).cast("string")).select(*_schema(HOLD_OUTPUT_DDL).fieldNames())
    return (runner.output().withColumn("state", F.lit("emitted"))
            .unionByName(runner.alerts().withColumn("state", F.lit("alerted")))
            .unionByName(held.withColumn("state", F.lit("held"))))


# Reference SQL (DuckDB, tables as views of the same names) stating what the
# enrichment stream appends in total; the tests compare the stream with it.
OWNER_LOOKUP_ENRICH_STREAM_SQL = """
SELECT c.ums_id_, c.ums_ts_, c.ums_op_, c.account_id, c.owner_id, c.owner_name, c.balance, o.city, o.age, o.tier
FROM account_changes c LEFT JOIN account_owners o ON c.owner_id = o.owner_id AND c.owner_name = o.owner_name
WHERE lower(c.ums_op_) <> 'b'
"""

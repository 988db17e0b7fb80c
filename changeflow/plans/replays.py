"""Jobs that read messages back from the archive, over all tables and schema versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import model
from changeflow.model import ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.functions.times import parse_dash_datetime
from changeflow.operators.intervals import merge_intervals, validity_periods
from changeflow.plans.config import load
from changeflow.plans.messages import messages
from changeflow.session import run_folder
from changeflow.sinks import tables
from changeflow.sources import archive, envelope

CHANGE_COLUMNS = [*model.POSITION, "tuple_pos", "ns_table", "ns_version", "protocol", ID, TS, OP, "cells"]


def archive_messages(spark: SparkSession, data_dir: str, root: str) -> archive.Archive:
    """An archive of the whole change topic."""
    stored = archive.Archive(spark, f"{root}/archive")
    stored.append(archive.archive_rows(messages(spark, data_dir)), 0)
    return stored


def archived_changes(archived: DataFrame) -> DataFrame:
    """One row per tuple of archived messages, each bound by its own field list, with a ``reason`` for rejects."""
    routed = envelope.with_routing(archived.select(*model.MESSAGE_COLUMNS, "ns_table", "ns_version"))
    bound = envelope.bind_declared(envelope.explode_tuples(envelope.with_envelope(routed)))
    return bound.select(*CHANGE_COLUMNS, "reason", "field_names", "field_types")


def replay_report(replayed: DataFrame) -> DataFrame:
    """Replayed and rejected tuples per table, version and field list."""
    return replayed.groupBy("ns_table", "ns_version", "field_names").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("replayed"), F.count("reason").alias("rejected"))


def archive_replay_with_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every archived version of every table in one run, so that schema changes can be checked.

    All tuples are decoded once into a new folder, rejected ones under a
    reason of their own; the report is written beside it.
    """
    root = run_folder(spark, "archive_replay_with_versions")
    stored = archive_messages(spark, data_dir, root)
    changes = archived_changes(stored.open(stored.index().where("valid")))
    path = tables.write_new(changes.withColumn("rejected", F.col("reason").isNotNull()), f"{root}/changes", ["rejected"])
    written = spark.read.schema(changes.schema).parquet(path)
    tables.write_new(replay_report(written), f"{root}/report")
    return spark.read.schema(changes.schema).parquet(f"{path}/rejected=false").select(*CHANGE_COLUMNS)


def failed_ranges(errors: DataFrame) -> DataFrame:
    """Event-time ranges that failed batches lost, merged per sink, with the name of the sink's source table.

    Ranges are closed and cut to milliseconds; a missing start leaves them
    open. A sink is named after its source, with or without ``_cur`` behind it.
    """
    start = F.coalesce(F.date_trunc("millisecond", "min_event_ts"), F.lit("0001-01-01").cast("timestamp"))
    ranges = errors.select("sink_namespace", start.alias("range_start"),
                           F.date_trunc("millisecond", "max_event_ts").alias("range_end"))
    return merge_intervals(ranges, ["sink_namespace"], "range_start", "range_end").withColumn(
        "table", envelope.table_name(F.col("sink_namespace")))


def lost_changes(stored: archive.Archive, ranges: DataFrame) -> DataFrame:
    """Archived changes of each sink's source table whose event time lies in one of the sink's ranges.

    Files outside all ranges are not opened. Ranges are cut into days, so
    that changes meet only those of their own table and day.
    """
    table = F.lower(envelope.namespace_part(F.col("ns_table"), 3))
    files = stored.index().where("valid").withColumn("table", table)
    first, last = F.date_trunc("millisecond", "min_ts"), F.date_trunc("millisecond", "max_ts")
    touched = files.join(ranges, (files["table"] == ranges["table"]) & (first <= F.col("range_end"))
                         & (last >= F.col("range_start")), "left_semi")
    # Days before the first and behind the last archived change need no rows.
    bounds = files.agg(F.min("min_ts").alias("lo"), F.max("max_ts").alias("hi")).first()
    days = F.expr("sequence(to_date(from_day), to_date(to_day))")
    daily = (ranges.withColumn("from_day", F.greatest("range_start", F.lit(bounds["lo"]).cast("timestamp")))
             .withColumn("to_day", F.least("range_end", F.lit(bounds["hi"]).cast("timestamp")))
             .where("to_date(from_day) <= to_date(to_day)").withColumn("day", F.explode(days)).drop("from_day", "to_day"))
    changes = archived_changes(stored.open(touched)).where("reason IS NULL").drop("reason", "field_names", "field_types")
    dated = ch.drop_before_images(changes).withColumn("table", table).withColumn("day", F.to_date(TS))
    return dated.join(daily, ["table", "day"]).where(F.col(TS).between(F.col("range_start"), F.col("range_end")))


LOST_CHANGES_SCHEMA = (
    "sink_namespace string, msg_topic string, msg_partition int, msg_offset bigint, tuple_pos int, ns_table string, "
    "ns_version string, ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, cells map<string, string>"
)


def failed_range_backfill_job(spark: SparkSession, data_dir: str, run: int = 1) -> DataFrame:
    """Replay what failed flow batches lost, for every sink, so that the sinks can be completed.

    Changes are written per sink as run number ``run``; a repeated run finds
    them complete and leaves them as they are.
    """
    root = run_folder(spark, "failed_range_backfill_job")
    stored = archive_messages(spark, data_dir, root)
    lost = lost_changes(stored, failed_ranges(load(spark, data_dir, "flow_errors")))
    tables.write_part(lost.select("sink_namespace", *[c for c in CHANGE_COLUMNS if c != "protocol"]), f"{root}/sinks", run, partition_by=["sink_namespace"])
    return tables.read_parts(spark, f"{root}/sinks", LOST_CHANGES_SCHEMA)


# Key fields of each table, by the fourth part of its name.
TABLE_KEYS = {
    "account_txn": ["txn_id"], "account": ["account_id"], "card": ["card_id"], "contact": ["key1", "key2"], "ticket": ["ticket_id"],
    "order_header": ["order_id"], "order_line": ["order_id", "line_no"], "product": ["sku"],
    "device_reading": ["device_id", "reading_at"], "device": ["device_id"], "campaign": ["campaign_id"], "fx_rate": ["pair"],
}


def typed_text(kind: Column, cell: Column) -> Column:
    """A text that is equal for cells of equal value: numbers and times in one spelling, other text as it is."""
    return (F.when(kind.isin("long", "int"), cell.try_cast("bigint").cast("string"))
            .when(kind == "decimal", cell.try_cast(envelope.DECIMAL_TYPE).cast("string"))
            .when(kind.isin("double", "float"), (cell.try_cast("double") + 0.0).cast("string"))
            .when(kind == "datetime", parse_dash_datetime(cell).cast("string"))
            .otherwise(cell))


def with_table_key(changes: DataFrame) -> DataFrame:
    """Add ``key``, the typed texts of the table's key fields; NULL if one is missing. Tables without known keys are left out."""
    names = F.create_map(*[part for table, fields in TABLE_KEYS.items() for part in (F.lit(table), F.array(*map(F.lit, fields)))])
    kinds = F.map_from_arrays("field_names", "field_types")
    keyed = changes.withColumn("_names", F.element_at(names, F.lower(envelope.namespace_part(F.col("ns_table"), 3))))
    keyed = keyed.where("_names IS NOT NULL").withColumn("_kinds", kinds)
    key = F.transform("_names", lambda n: typed_text(F.element_at(F.col("_kinds"), n), F.element_at(F.col("cells"), n)))
    return keyed.withColumn("key", F.when(F.forall(key, lambda part: part.isNotNull()), key)).drop("_names", "_kinds")


def newest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change per key as ``row``, by version, event time and place in the topic; deletes are kept."""
    order = F.struct(ID, TS, *model.POSITION, "tuple_pos")
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in changes.columns if c not in keys]), order).alias("row"))


def database_mirror_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current rows of every archived table in one run, to seed or refill a whole database.

    Each table gets a folder of its own; changes without a key or version are
    quarantined, and a report counts changes, live rows and deleted keys.
    """
    root = run_folder(spark, "database_mirror_job")
    stored = archive_messages(spark, data_dir, root)
    accepted = archived_changes(stored.open(stored.index().where("valid"))).where("reason IS NULL")
    keyed = with_table_key(ch.drop_before_images(accepted)).drop("reason", "field_names", "field_types").persist()
    usable = F.col("key").isNotNull() & F.col(ID).isNotNull()
    tables.write_new(keyed.where(~usable), f"{root}/quarantine")
    newest = newest_rows(keyed.where(usable), ["ns_table", "key"]).persist()
    live = ~F.coalesce(ch.op_is(model.DELETE, f"row.{OP}"), F.lit(False))
    columns = ["ns_table", *model.POSITION, "tuple_pos", ID, TS, "cells"]
    rows = newest.where(live).select("ns_table", *[f"row.{c}" for c in columns[1:]])
    path = tables.write_new(rows, f"{root}/tables", ["ns_table"])
    report = newest.groupBy("ns_table").agg(F.count_if(live).alias("live_rows"), F.count_if(~live).alias("deleted_keys"))
    tables.write_new(keyed.groupBy("ns_table").agg(F.count("*").alias("changes")).join(report, "ns_table", "left"), f"{root}/report")
    keyed.unpersist()
    newest.unpersist()
    return spark.read.schema(rows.schema).parquet(path).select(*columns)


READING_TABLE, DEVICE_TABLE = "mysql.iot04.telemetry.device_reading", "mysql.iot04.telemetry.device"


def site_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise device readings per day and the site where the device stood at that time.

    A device's changes become periods of validity, so each reading finds the
    one row that was current when it was taken.
    """
    root = run_folder(spark, "site_telemetry_job")
    stored = archive_messages(spark, data_dir, root)
    files = stored.index().where(F.col("valid") & F.col("ns_table").isin(READING_TABLE, DEVICE_TABLE))
    accepted = archived_changes(stored.open(files)).where("reason IS NULL")
    changes = ch.drop_before_images(accepted).where(F.col(ID).isNotNull()).persist()

    def cell(name: str, kind: str) -> Column:
        return envelope.strict_value(F.element_at("cells", name), kind).alias(name)

    place = [ID, TS, *model.POSITION, "tuple_pos", OP]
    readings = changes.where(F.col("ns_table") == READING_TABLE).select(
        cell("device_id", "bigint"), cell("reading_at", "timestamp"), cell("temp", "double"), cell("humidity", "double"), *place)
    newest = newest_rows(ch.drop_null_keys(readings, ["device_id", "reading_at"]), ["device_id", "reading_at"])
    taken = newest.where(~F.coalesce(ch.op_is(model.DELETE, f"row.{OP}"), F.lit(False))).select("device_id", "reading_at", "row.temp", "row.humidity")
    devices = changes.where(F.col("ns_table") == DEVICE_TABLE).select(cell("device_id", "bigint"), *place, cell("site", "string"))
    periods = validity_periods(devices, ["device_id"]).where(~F.coalesce(ch.op_is(model.DELETE), F.lit(False)))
    stands = (taken["device_id"] == periods["device_id"]) & (F.col("reading_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("reading_at") < F.col("valid_to")))
    placed = taken.join(periods, stands, "left").select(F.to_date("reading_at").alias("day"), "site", taken["device_id"], "temp", "humidity")
    summary = placed.groupBy("day", "site").agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices"), F.avg("temp").alias("temp_avg"),
        F.max("temp").alias("temp_max"), F.avg("humidity").alias("humidity_avg"))
    path = tables.write_new(summary, f"{root}/summary")
    changes.unpersist()
    return spark.read.parquet(path)


def archive_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in weekly runs, merge their small files and return the index of the result."""
    root = run_folder(spark, "archive_compaction_job")
    stored = archive.Archive(spark, f"{root}/archive")
    rows = archive.archive_rows(messages(spark, data_dir)).withColumn("week", F.date_trunc("week", "arrival_date")).persist()
    weeks = sorted(row["week"] for row in rows.select("week").distinct().collect())
    for number, week in enumerate(weeks):
        stored.append(rows.where(F.col("week") == F.lit(week).cast("timestamp")), number)
    rows.unpersist()
    stored.compact(len(weeks) - 1)
    return stored.index().select(
        "file_path", *archive.UNIT, "messages", "bytes", F.date_trunc("millisecond", "min_ts").alias("min_ts"),
        F.date_trunc("millisecond", "max_ts").alias("max_ts"))


HEADER_COLUMNS = {ID: "bigint", TS: "timestamp", OP: "string", "order_id": "bigint", "total": "double"}
LINE_COLUMNS = {ID: "bigint", TS: "timestamp", OP: "string", "order_id": "bigint", "line_no": "int", "qty": "int", "price": "decimal(38,18)"}


def current_rows(msgs: DataFrame, table: str, columns: dict[str, str], keys: list[str]) -> DataFrame:
    """Latest live row per key of one table of the topic, typed leniently."""
    rows = envelope.lenient_changes(msgs, table, columns).where(F.col(ID).isNotNull())
    return ch.snapshot(rows.select(*columns), keys)


def order_line_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the current lines of each order and set them beside the order's header.

    Orders without a header, or without lines, come out as well.
    """
    topic = messages(spark, data_dir)
    headers = current_rows(topic, "postgresql.shop03.shop.order_header", HEADER_COLUMNS, ["order_id"])
    lines = current_rows(topic, "postgresql.shop03.shop.order_line", LINE_COLUMNS, ["order_id", "line_no"])
    totals = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.round(F.sum(F.col("qty") * F.col("price")), 4).cast("decimal(38,4)").alias("line_total"))
    joined = headers.select("order_id", F.lit(True).alias("has_header"), F.col("total").alias("header_total")).join(totals, "order_id", "full")
    out = joined.select("order_id", F.coalesce("has_header", F.lit(False)).alias("has_header"), "header_total",
                        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "line_total")
    return spark.read.parquet(tables.write_new(out, run_folder(spark, "order_line_totals_job")))

"""Jobs over the custom JSON user-profile topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.times import parse_event_time
from changeflow.model import ACTIVE, ID, TS
from changeflow.operators import changes as ch
from changeflow.operators.lookup import nested_filter
from changeflow.plans.config import load
from changeflow.sources import custom_json as cj
from changeflow.sources.envelope import dedupe_positions

# Declared flattening of the user-profile messages.
USER_MAPPING = cj.JsonMapping(
    columns={
        "user_id": ("$.id", "bigint"),
        "name": ("$.name", "string"),
        "province": ("$.address.province", "string"),
        "city": ("$.address.city", "string"),
    },
    required=["$.address"],
    tuple_field=cj.TupleField("$.message", "|", ["log_time", "log_level"]),
    id="$.seq",
    ts="$.time",
    op="$.op",
    op_map="i:INS,u:UPD,d:DEL",
)
# One row per phone number of a user, and one per contact.
PHONE_MAPPING = cj.JsonMapping(
    columns={"user_id": ("$.id", "bigint"), "name": ("$.name", "string")},
    array_field=cj.ArrayField("$.phone", "phone_pos", "phone"),
)
CONTACT_MAPPING = cj.JsonMapping(
    columns={"user_id": ("$.id", "bigint")},
    array_field=cj.ArrayField("$.contacts", "contact_pos", {
        "contact_name": ("name", "string"), "contact_phones": ("phone", "array<string>")}),
    id="$.seq",
    ts="$.time",
    op="$.op",
    op_map="i:INS,u:UPD,d:DEL",
)
USER_STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("log_time", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField(ID, T.LongType()),
    T.StructField(TS, T.TimestampType()),
    T.StructField(ACTIVE, T.IntegerType()),
])


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "custom_messages")


def user_changes(msgs: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Flatten user messages into change rows and rejects (position and reason)."""
    flat = cj.flatten_json(msgs, USER_MAPPING, dedupe)
    rejects = flat.where(F.col("reason").isNotNull()).select("msg_topic", "msg_partition", "msg_offset", "reason")
    rows = flat.where(F.col("reason").isNull()).select(
        "user_id", "name", "province", "city", "log_time", "log_level", ID, TS, "ums_op_"
    )
    return rows, rejects


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user state from the whole topic (what the merge flow maintains)."""
    empty = spark.createDataFrame([], USER_STATE_SCHEMA)
    # Copies of a record merge into the same row, so they need no removal here.
    rows, _ = user_changes(messages(spark, data_dir), dedupe=False)
    return ch.merge_changes(empty, rows, ["user_id"])


def live_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users per province and latest log level from the merged user state."""
    live = user_state(spark, data_dir).where(F.col(ACTIVE) == 1)
    return live.groupBy("province", "log_level").agg(
        F.count(F.lit(1)).alias("users"), F.max(TS).alias("latest_ts")
    )


def explode_phone_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per phone number; a missing phone array gives one row of NULLs."""
    flat = cj.flatten_json(messages(spark, data_dir), PHONE_MAPPING, dedupe=False).where("reason IS NULL")
    out = flat.select("msg_topic", "msg_partition", "msg_offset", "phone_pos", "user_id", "name", "phone")
    return dedupe_positions(out, ("phone_pos",))


CONTACTS_TYPE = "array<struct<name: string, phone: array<string>>>"


def _two_phones(contact):
    return F.coalesce(F.size(contact["phone"]), F.lit(0)) >= 2


def contacts_nested_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of user documents having a contact with at least two phones."""
    bodies = cj.with_body(messages(spark, data_dir), dedupe=False).where("readable")
    docs = bodies.select(
        "msg_topic", "msg_partition", "msg_offset",
        cj.field("$.id", "bigint").alias("user_id"),
        cj.field("$.contacts", CONTACTS_TYPE).alias("_contacts"),
    )
    out = nested_filter(docs, "_contacts", _two_phones, "contact_pos", "_c")
    out = out.select(
        "msg_topic", "msg_partition", "msg_offset", F.col("contact_pos").cast("int"), "user_id",
        F.col("_c.name").alias("contact_name"),
        F.coalesce(F.size("_c.phone"), F.lit(0)).cast("int").alias("phone_count"),
    )
    return dedupe_positions(out, ("contact_pos",))


def custom_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed event-time text of each message normalised to one timestamp."""
    bodies = cj.with_body(messages(spark, data_dir), dedupe=False).where("readable")
    raw = cj.field("$.time", "string")
    return dedupe_positions(bodies.select("msg_topic", "msg_partition", "msg_offset", raw.alias("raw_time"),
                                          parse_event_time(raw).alias("event_ts")))


def infer_json_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft flattening mapping (paths and types) inferred from every message."""
    # Messages are counted by distinct record position, so copies need no removal.
    return cj.infer_json_mapping(cj.with_body(messages(spark, data_dir), dedupe=False))


def contact_rows(msgs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Append-only contact rows of user messages (no compaction, no version check)."""
    return cj.flatten_json(msgs, CONTACT_MAPPING, dedupe).where("reason IS NULL").select(
        "msg_topic", "msg_partition", "msg_offset", "contact_pos", "user_id", "contact_name", "contact_phones", ID, TS, "ums_op_"
    )

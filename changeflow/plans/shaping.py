"""Jobs that shape account rows for the stores and topics they are written to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import values as v
from changeflow.functions.hashing import string_hash
from changeflow.model import ACTIVE, ID, INCREMENT, OP, TS
from changeflow.operators import changes as ch
from changeflow.plans.config import ACCOUNT_KEY, RAW_TIE, STATE_TIE, changes, load, state
from changeflow.session import run_folder
from changeflow.sinks import shaping, tables

FLAT_NAMESPACE = "mysql.dw05.mart.account_flat.1.0.0"
SNAPSHOT_NAMESPACE = "mysql.dw05.mart.account_cur.1.0.0"


def wire_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account state rows rendered as envelope text cells."""
    cols = ["account_id", "owner_id", "owner_name", "balance", "opened_on", "updated_at", ID, TS, ACTIVE]
    return v.to_wire_strings(state(spark, data_dir).select(*cols))


def row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-column row keys: md5 prefix plus id, and hash bucket plus reversed id."""
    rows = state(spark, data_dir)
    text = F.col("account_id").cast("string")
    key_hash = v.row_key(v.hash_bucket("owner_name", 16), "_", F.reverse(text))
    return rows.select("account_id", v.md5_row_key("account_id").alias("key_md5"), key_hash.alias("key_hash"))


def owner_name_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatible 32-bit hash of owner names and its two-digit bucket."""
    rows = load(spark, data_dir, "account_owners").select("owner_id", "owner_name")
    hashed = rows.withColumn("name_hash", string_hash("owner_name"))
    bucket = F.lpad((v.int32_abs(F.col("name_hash")) % F.lit(64)).cast("string"), 2, "0")
    return hashed.select("owner_id", "owner_name", "name_hash", bucket.alias("bucket"))


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-document ids ``<owner_id>_<branch_code>`` of compacted changes; NULL parts left out."""
    keys = ["owner_id", "branch_code"]
    rows = ch.drop_null_keys(changes(spark, data_dir), keys).select(*keys, ID, TS, OP)
    compacted = ch.compact(rows, keys)
    return compacted.select(v.document_id(keys).alias("doc_id"), *keys, ID, OP)


def nest_account_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON documents built from flat state rows, declared fields only."""
    rows = state(spark, data_dir)
    doc = v.nest_json({
        "id": "account_id",
        "owner": {"id": "owner_id", "name": "owner_name"},
        "money": {"balance": "balance", "branch": "branch_code"},
        "active": F.col(ACTIVE) == 1,
        "version": ID,
    })
    return rows.select("account_id", doc.alias("doc"))


def encode_flat_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat JSON message per change, system fields kept, keyed by version."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    return shaping.encode_flat_json(rows, FLAT_NAMESPACE, INCREMENT, keep_system=True, key_suffix=F.col(ID).cast("string"))


def search_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-index actions for compacted changes with event-time index suffixes."""
    compacted = ch.compact(changes(spark, data_dir), ACCOUNT_KEY)
    source = ["owner_id", "owner_name", "branch_code", "balance", "status", TS]
    actions = shaping.search_actions(compacted, "accounts_", "account_id", source)
    # Offline, the actions are written per target index for a bulk loader
    # that sends them with external versioning.
    path = tables.write_new(actions, run_folder(spark, "search_index_documents"), partition_by=["index_name"])
    return spark.read.schema(actions.schema).parquet(path).select(*actions.columns)


def document_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document collection after inserting new and replacing older documents."""
    merged = ch.merge_changes(state(spark, data_dir), changes(spark, data_dir), ACCOUNT_KEY)
    return merged.select(F.col("account_id").cast("string").alias("_id"), *merged.columns)


def wide_column_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-guarded wide-column cells of compacted changes."""
    compacted = ch.compact(changes(spark, data_dir), ACCOUNT_KEY)
    cells = load(spark, data_dir, "account_cells")
    qualifiers = ["owner_name", "branch_code", "balance", "status", ACTIVE]
    return shaping.version_guarded_cells(compacted, cells, "account_id", "f", qualifiers)


def snapshot_backfill_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live snapshot packed into envelope messages of at most fifty rows."""
    snap = ch.snapshot(changes(spark, data_dir), ACCOUNT_KEY)
    rows = snap.select(ID, TS, OP, "account_id", "owner_id", "owner_name", "branch_code", "balance", "status",
                       "note", "opened_on", "updated_at")
    packed = shaping.encode_envelopes(rows, SNAPSHOT_NAMESPACE, INCREMENT, batch_size=50)
    # Offline, the messages are written to a folder instead of the topic.
    path = tables.write_new(packed, run_folder(spark, "snapshot_backfill_envelopes"))
    return spark.read.schema(packed.schema).parquet(path)


# Reference SQL (DuckDB, tables as views of the same names) stating what the
# jobs above return; the tests compare each job with it.

WIRE_STRINGS_SQL = """
SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(owner_id AS VARCHAR) AS owner_id, owner_name,
       CAST(balance AS VARCHAR) AS balance, strftime(opened_on, '%Y-%m-%d') AS opened_on,
       strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%g') AS updated_at, CAST(ums_id_ AS VARCHAR) AS ums_id_,
       strftime(timezone('UTC', ums_ts_), '%Y-%m-%d %H:%M:%S.%g') AS ums_ts_, CAST(ums_active_ AS VARCHAR) AS ums_active_
FROM account_state
"""

DOCUMENT_IDS_SQL = """
SELECT CAST(owner_id AS VARCHAR) || '_' || branch_code AS doc_id, owner_id, branch_code, ums_id_, ums_op_
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, branch_code ORDER BY ums_id_ DESC, ums_ts_ DESC, ums_op_ DESC) AS rn
      FROM account_changes WHERE lower(ums_op_) <> 'b' AND owner_id IS NOT NULL AND branch_code IS NOT NULL)
WHERE rn = 1
"""

DOCUMENT_STORE_REPLACE_SQL = f"""
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {STATE_TIE}) AS rn
                   FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL) WHERE rn = 1),
merged AS (
    SELECT account_id, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at, ums_id_, ums_ts_,
           CAST(CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END AS INTEGER) AS ums_active_
    FROM latest c
    WHERE NOT EXISTS (SELECT 1 FROM account_state s WHERE s.account_id = c.account_id AND s.ums_id_ >= c.ums_id_)
    UNION ALL
    SELECT account_id, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at, ums_id_, ums_ts_,
           ums_active_
    FROM account_state s
    WHERE NOT EXISTS (SELECT 1 FROM latest c WHERE c.account_id = s.account_id AND c.ums_id_ > s.ums_id_))
SELECT CAST(account_id AS VARCHAR) AS _id, * FROM merged
"""

WIDE_COLUMN_CELLS_SQL = f"""
WITH latest AS (
    SELECT *, substr(md5(CAST(account_id AS VARCHAR)), 1, 4) || '_' || CAST(account_id AS VARCHAR) AS row_key
    FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE}) AS rn
          FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL) WHERE rn = 1),
stored AS (
    SELECT row_key, arg_max(cell_value, cell_version) AS v FROM account_cells
    WHERE family = 'f' AND qualifier = 'ums_id_' GROUP BY row_key),
kept AS (
    SELECT l.* FROM latest l LEFT JOIN stored s ON s.row_key = l.row_key
    WHERE NOT coalesce(regexp_full_match(trim(s.v), '-?[0-9]+') AND TRY_CAST(trim(s.v) AS BIGINT) >= l.ums_id_, false))
SELECT row_key, 'f' AS family, 'owner_name' AS qualifier, owner_name AS cell_value, ums_id_ AS version FROM kept
UNION ALL SELECT row_key, 'f', 'branch_code', branch_code, ums_id_ FROM kept
UNION ALL SELECT row_key, 'f', 'balance', CAST(balance AS VARCHAR), ums_id_ FROM kept
UNION ALL SELECT row_key, 'f', 'status', status, ums_id_ FROM kept
UNION ALL SELECT row_key, 'f', 'ums_active_', CASE WHEN lower(ums_op_) = 'd' THEN '0' ELSE '1' END, ums_id_ FROM kept
"""

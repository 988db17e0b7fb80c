"""Batch jobs that apply the account change log to stored tables.

Every job writes its result as a new table version (never half-written:
readers only see committed versions) and returns it read back; a retried
run with the same version number leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import ACTIVE, DELETE, ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators.intervals import validity_periods
from changeflow.operators.steps import sql_step
from changeflow.plans.config import ACCOUNT_BUSINESS, ACCOUNT_KEY, RAW_TIE, STATE_TIE, changes, load, state
from changeflow.session import run_folder
from changeflow.sinks import jdbc, shaping, tables
from changeflow.sinks.state import StateTable


def account_log_merge_job(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Versioned upsert with soft deletes of the change log into the account state.

    Changes with a NULL key are quarantined to their own table.
    """
    root = run_folder(spark, "account_log_merge_job")
    log = changes(spark, data_dir)
    tables.write_version(ch.null_key_rows(ch.drop_before_images(log), ACCOUNT_KEY), f"{root}/quarantine", version)
    merged = ch.merge_changes(state(spark, data_dir), log, ACCOUNT_KEY)
    path = tables.write_version(merged, f"{root}/state", version)
    return spark.read.parquet(path)


def account_log_split_merge_job(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Apply the change log to a plain data table (hard deletes) plus a version ledger."""
    root = run_folder(spark, "account_log_split_merge_job")
    stored = state(spark, data_dir)
    data = stored.where(F.col(ACTIVE) == 1).select(*ACCOUNT_BUSINESS)
    ledger = stored.select(*ACCOUNT_KEY, ID, TS, ACTIVE)
    new_data, new_ledger = ch.merge_split(data, ledger, changes(spark, data_dir), ACCOUNT_KEY)
    tables.write_version(new_ledger, f"{root}/ledger", version)
    path = tables.write_version(new_data, f"{root}/data", version)
    return spark.read.parquet(path)


def account_history_job(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Turn the change log into periods of validity, so that any past state can be queried by time."""
    periods = validity_periods(changes(spark, data_dir), ACCOUNT_KEY).where(~ch.op_is(DELETE))
    path = tables.write_version(periods.select("account_id", ID, "valid_from", "valid_to", *ACCOUNT_BUSINESS[1:]),
                                run_folder(spark, "account_history_job"), version)
    return spark.read.parquet(path)


DELTA_TIMES = {"old": "2024-03-15 00:00:00", "new": "2024-03-22 00:00:00"}
COMPARED = ["owner_id", "owner_name", "branch_code", "balance", "status", "note", "opened_on"]


def account_delta_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts added, removed or changed between two points in time, for systems that load differences."""
    both = ch.snapshots_at(changes(spark, data_dir).drop("ums_uid_", "updated_at"), ACCOUNT_KEY, DELTA_TIMES)
    old, new = F.struct(*[f"old.{c}" for c in COMPARED]), F.struct(*[f"new.{c}" for c in COMPARED])
    delta = (F.when(F.col("old").isNull() & F.col("new").isNotNull(), F.lit("added"))
             .when(F.col("old").isNotNull() & F.col("new").isNull(), F.lit("removed"))
             .when(~old.eqNullSafe(new), F.lit("changed")))
    exported = both.withColumn("delta", delta).where("delta IS NOT NULL").withColumn("row", F.coalesce("new", "old"))
    path = tables.write_new(exported.select("account_id", "delta", *[f"row.{c}" for c in COMPARED], f"row.{ID}"),
                            run_folder(spark, "account_delta_export_job"))
    return spark.read.parquet(path)


FROZEN_OWNERS = """
SELECT 'u' AS ums_op_, max(ums_id_) AS ums_id_, max(ums_ts_) AS ums_ts_, owner_id,
       count_if(lower(ums_op_) <> 'd') AS accounts,
       CAST(sum(CASE WHEN lower(ums_op_) <> 'd' THEN balance END) AS DECIMAL(28, 2)) AS balance_total
FROM account
WHERE owner_id IN (SELECT owner_id FROM account WHERE status = 'frozen' AND lower(ums_op_) <> 'd')
GROUP BY owner_id
"""


def frozen_owner_sql_job(spark: SparkSession, data_dir: str, sql: str = FROZEN_OWNERS) -> DataFrame:
    """Run a user's SQL over the newest change of each account; it must keep the system columns.

    The given text totals the live balances of owners with a frozen account.
    """
    rows = sql_step(ch.compact(changes(spark, data_dir), ACCOUNT_KEY), sql, "account")
    return rows.select("owner_id", "accounts", "balance_total", ID, TS, OP)


def erasable_owners(log: DataFrame, current: DataFrame) -> DataFrame:
    """Owners in the log who hold no live account, nor one whose newest version several changes share."""
    held = ch.drop_before_images(log).where(~ch.op_is(DELETE)).join(current.select("account_id", ID), ["account_id", ID], "left_semi")
    holders = current.where(F.col(ACTIVE) == 1).select("owner_id").unionByName(held.select("owner_id"))
    return log.where("owner_id IS NOT NULL").select("owner_id").distinct().join(holders, "owner_id", "left_anti")


def owner_erasure_job(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Remove names and notes of owners without a live account from the change log and from the state table.

    Keys, versions and other values stay, so replays give the same tables.
    """
    root = run_folder(spark, "owner_erasure_job")
    log = changes(spark, data_dir)
    current = spark.read.parquet(tables.write_new(ch.merge_changes(state(spark, data_dir), log, ACCOUNT_KEY), f"{root}/merged"))
    owners = spark.read.parquet(tables.write_version(erasable_owners(log, current), f"{root}/owners", version))

    def erase(rows: DataFrame) -> DataFrame:
        marked = rows.join(owners.withColumn("erased", F.lit(True)), "owner_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
        return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in ("owner_name", "note") else c for c in rows.columns], "erased")

    tables.write_version(erase(current).drop("erased"), f"{root}/state", version)
    written = spark.read.parquet(tables.write_version(erase(log), f"{root}/log", version))
    report = written.where("erased").agg(F.count_distinct("owner_id").alias("owners"), F.count("*").alias("rows"))
    tables.write_version(report, f"{root}/report", version)
    return written


def state_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the parts that merges appended to the account state into a new base, with each key's stored rows before.

    The log's changes are appended day by day, as a stream would. Folding
    writes only the slices of the table that parts have touched.
    """
    root = run_folder(spark, "state_table_compaction")
    stored = state(spark, data_dir)
    table = StateTable(spark, f"{root}/state", ACCOUNT_KEY, stored.schema)
    table.initialize(stored)
    log = changes(spark, data_dir).withColumn("day", F.to_date(TS))
    days = sorted(row["day"] for row in log.select("day").distinct().collect())
    for number, day in enumerate(days):
        table.append(ch.mark_active(ch.compact(log.where(F.col("day") == F.lit(day)), ACCOUNT_KEY)), number)
    before = spark.read.parquet(tables.write_new(table.stored_versions(), f"{root}/before"))
    table.compact(len(days))
    folded = table.read().join(before, ACCOUNT_KEY)
    report = folded.agg(F.count("*").alias("keys"), F.sum("stored_versions").alias("rows_before"), F.count("*").alias("rows_after"))
    tables.write_new(report, f"{root}/report")
    return folded


EDIT_WHERE = "age >= 60 AND tier = 'silver'"
DELETE_WHERE = "city IS NULL AND age < 30"


def edit_owner_table(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Set tier to gold for older silver owners, then delete young owners without a city."""
    owners = load(spark, data_dir, "account_owners")
    edited = ch.edit_table(owners, F.expr(EDIT_WHERE), {"tier": F.lit("gold")}, F.expr(DELETE_WHERE))
    path = tables.write_version(edited, run_folder(spark, "edit_owner_table"), version)
    return spark.read.parquet(path)


def target_checks() -> list:
    """Constraints of the relational target table (the account state schema)."""
    return [
        ("null_key", F.col("account_id").isNull()),
        ("balance_overflow", ~shaping.decimal_fits("balance", 18, 2)),
    ]


def jdbc_guarded_merge(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Final content of the relational table after a staged, version-guarded merge.

    Changes the table would refuse are quarantined first; the rest are
    staged and merged with the guard ``new.ums_id_ > stored.ums_id_``
    (see :func:`changeflow.sinks.jdbc.write_jdbc_merge`). Without a database
    connection the same guarded merge is evaluated in Spark over the stored
    table, which is what the database would hold.
    """
    log = ch.drop_before_images(changes(spark, data_dir))
    checked = shaping.split_writable(log, target_checks())
    root = run_folder(spark, "jdbc_guarded_merge")
    tables.write_version(checked.where(~F.col("writable")), f"{root}/quarantine", version)
    writable = checked.where("writable").drop("reason", "writable")
    staged = ch.mark_active(ch.compact(writable, ACCOUNT_KEY))
    staging = tables.write_version(staged, f"{root}/staging", version)
    staged = spark.read.schema(staged.schema).parquet(staging)
    return jdbc.guarded_merge_staged(state(spark, data_dir), staged, ACCOUNT_KEY)


# Reference SQL (DuckDB, tables as views of the same names) stating what the
# jobs above return; the tests compare each job with it.

_KEPT = "lower(ums_op_) <> 'b' AND account_id IS NOT NULL"
_LATEST = f"""(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {STATE_TIE}) AS rn
      FROM account_changes WHERE {_KEPT})"""
_LATEST_RAW = f"""(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE}) AS rn
      FROM account_changes WHERE {_KEPT})"""
_BUSINESS = "account_id, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at"

ACCOUNT_HISTORY_JOB_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, ums_id_ ORDER BY ums_ts_ DESC, {RAW_TIE}) AS rn
    FROM account_changes WHERE {_KEPT}),
periods AS (
    SELECT *, min(ums_ts_) OVER (PARTITION BY account_id ORDER BY ums_id_ DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valid_to
    FROM versions WHERE rn = 1)
SELECT account_id, ums_id_, ums_ts_ AS valid_from, valid_to, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at
FROM periods WHERE (valid_to IS NULL OR valid_to > ums_ts_) AND lower(ums_op_) <> 'd'
"""

FROZEN_OWNER_SQL_JOB_SQL = f"""
WITH latest AS (SELECT * FROM {_LATEST_RAW} WHERE rn = 1)
SELECT owner_id, count(*) FILTER (lower(ums_op_) <> 'd') AS accounts,
       CAST(sum(balance) FILTER (lower(ums_op_) <> 'd') AS DECIMAL(28, 2)) AS balance_total,
       max(ums_id_) AS ums_id_, max(ums_ts_) AS ums_ts_, 'u' AS ums_op_
FROM latest WHERE owner_id IS NOT NULL
GROUP BY owner_id HAVING count(*) FILTER (status = 'frozen' AND lower(ums_op_) <> 'd') > 0
"""

_AT = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, ums_op_ DESC, owner_id DESC NULLS LAST,
        owner_name DESC NULLS LAST, branch_code DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST,
        note DESC NULLS LAST, opened_on DESC NULLS LAST) AS rn
    FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL AND ums_ts_ <= TIMESTAMPTZ '{}+00')
    WHERE rn = 1 AND lower(ums_op_) <> 'd')"""

ACCOUNT_DELTA_EXPORT_JOB_SQL = f"""
SELECT account_id, CASE WHEN o.ums_id_ IS NULL THEN 'added' WHEN n.ums_id_ IS NULL THEN 'removed' ELSE 'changed' END AS delta,
       {", ".join(f"CASE WHEN n.ums_id_ IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in [*COMPARED, "ums_id_"])}
FROM {_AT.format(DELTA_TIMES["old"])} o FULL JOIN {_AT.format(DELTA_TIMES["new"])} n USING (account_id)
WHERE o.ums_id_ IS NULL OR n.ums_id_ IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in COMPARED)}
"""

STATE_TABLE_COMPACTION_SQL = f"""
WITH parts AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, date_trunc('day', ums_ts_) ORDER BY ums_id_ DESC, ums_ts_ DESC, {STATE_TIE}) AS rn
    FROM account_changes WHERE {_KEPT}),
stored AS (
    SELECT {_BUSINESS}, ums_id_, ums_ts_, ums_active_, 1 AS base FROM account_state
    UNION ALL
    SELECT {_BUSINESS}, ums_id_, ums_ts_, CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END, 0 FROM parts WHERE rn = 1),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS stored_versions,
           row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, base DESC, ums_ts_ DESC) AS rn
    FROM stored)
SELECT {_BUSINESS}, ums_id_, ums_ts_, ums_active_, stored_versions FROM ranked WHERE rn = 1
"""

ACCOUNT_LOG_MERGE_JOB_SQL = f"""
SELECT {_BUSINESS}, ums_id_, ums_ts_, CAST(CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END AS INTEGER) AS ums_active_
FROM {_LATEST} c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM account_state s WHERE s.account_id = c.account_id AND s.ums_id_ >= c.ums_id_)
UNION ALL
SELECT {_BUSINESS}, ums_id_, ums_ts_, ums_active_ FROM account_state s
WHERE NOT EXISTS (SELECT 1 FROM {_LATEST} c WHERE c.rn = 1 AND c.account_id = s.account_id AND c.ums_id_ > s.ums_id_)
"""

JDBC_GUARDED_MERGE_SQL = ACCOUNT_LOG_MERGE_JOB_SQL.replace(_LATEST, _LATEST_RAW)

ACCOUNT_LOG_SPLIT_MERGE_JOB_SQL = f"""
WITH applied AS (
    SELECT c.* FROM {_LATEST_RAW} c LEFT JOIN account_state s ON s.account_id = c.account_id
    WHERE c.rn = 1 AND (s.account_id IS NULL OR c.ums_id_ > s.ums_id_))
SELECT {_BUSINESS} FROM applied WHERE lower(ums_op_) <> 'd'
UNION ALL
SELECT {_BUSINESS} FROM account_state s
WHERE ums_active_ = 1 AND NOT EXISTS (SELECT 1 FROM applied a WHERE a.account_id = s.account_id)
"""

EDIT_OWNER_TABLE_SQL = """
SELECT owner_id, owner_name, address, city, age,
       CASE WHEN age >= 60 AND tier = 'silver' THEN 'gold' ELSE tier END AS tier, updated_at
FROM account_owners WHERE NOT coalesce(city IS NULL AND age < 30, false)
"""

OWNER_ERASURE_JOB_SQL = f"""
WITH merged AS ({ACCOUNT_LOG_MERGE_JOB_SQL}),
holders AS (
    SELECT owner_id FROM merged WHERE ums_active_ = 1
    UNION
    SELECT c.owner_id FROM account_changes c JOIN merged m USING (account_id, ums_id_) WHERE lower(c.ums_op_) NOT IN ('b', 'd')),
marked AS (
    SELECT *, owner_id IS NOT NULL AND owner_id NOT IN (SELECT owner_id FROM holders WHERE owner_id IS NOT NULL) AS erased
    FROM account_changes)
SELECT ums_id_, ums_ts_, ums_op_, ums_uid_, account_id, owner_id, CASE WHEN NOT erased THEN owner_name END AS owner_name,
       branch_code, balance, status, CASE WHEN NOT erased THEN note END AS note, opened_on, updated_at, erased
FROM marked
"""

"""Jobs over the account change log and the account state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.model import ACTIVE, ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators import monitoring, steps
from changeflow.operators.lookup import match_text
from changeflow.operators.windows import balanced_row_offsets, heavy_key
from changeflow.plans.config import ACCOUNT_KEY, RAW_TIE, STATE_TIE, changes, state
from changeflow.session import run_folder
from changeflow.sinks import shaping, tables
from changeflow.functions.values import normalize_text, plain_decimal_text

# Parameters of the reports below.
SNAPSHOT_ASOF_START, SNAPSHOT_ASOF_END = "2024-03-01 00:00:00", "2024-03-20 00:00:00"
REPLAY_WINDOW = ("2024-03-10 00:00:00", "2024-03-12 00:00:00")
RECONCILE_WINDOW = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")
NOTE_TERMS = ["ka%", "dan vos", "mi", "ber_ost%"]
REQUIRED_FIELDS = ["owner_name", "branch_code", "note"]


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live row per account from the whole change log."""
    return ch.snapshot(changes(spark, data_dir), ACCOUNT_KEY)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per account by version, deletes kept, as done before every write."""
    out = ch.compact(changes(spark, data_dir), ACCOUNT_KEY)
    return out.select("account_id", ID, TS, OP, "owner_id", "owner_name", "branch_code", "balance", "status",
                      "note", "opened_on", "updated_at")


def compact_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per account by event time (then version), deletes kept."""
    out = ch.compact_by_time(changes(spark, data_dir), ACCOUNT_KEY)
    return out.select("account_id", ID, TS, OP, "balance", "status")


def account_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time snapshot: latest live row per account within an event-time range."""
    out = ch.snapshot(changes(spark, data_dir), ACCOUNT_KEY, SNAPSHOT_ASOF_START, SNAPSHOT_ASOF_END)
    return out.select("account_id", ID, TS, "owner_id", "owner_name", "branch_code", "balance", "status",
                      "note", "opened_on", "updated_at")


def between_times_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time range filter of a replay job, both ends included."""
    return ch.between_times(changes(spark, data_dir), *REPLAY_WINDOW)


def mark_active_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active flag instead of op, system columns renamed to the target's names."""
    rows = ch.drop_before_images(changes(spark, data_dir)).select("account_id", "balance", ID, TS, OP)
    out = ch.mark_active(rows, rename={ID: "row_version", TS: "event_time"})
    return out.select("account_id", "balance", "row_version", "event_time", ACTIVE)


def plan_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update or stale label of each compacted change against the stored version."""
    compacted = ch.compact(changes(spark, data_dir), ACCOUNT_KEY)
    out = ch.plan_merge(state(spark, data_dir), compacted, ACCOUNT_KEY)
    return out.select("account_id", ID, OP, "stored_id", "action")


def append_only_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only sink mode: stored rows plus every non-before-image change.

    The stored table is left as it is; the changes are appended as a new
    part next to it, and the target is the stored rows plus its parts.
    """
    stored = state(spark, data_dir)
    appended = ch.append_changes(stored.limit(0), changes(spark, data_dir))
    path = tables.write_part(appended, run_folder(spark, "append_only_changes"), 1)
    return stored.unionByName(spark.read.schema(stored.schema).parquet(path))


def upsert_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconditional upsert of each changed key's newest change."""
    return ch.upsert(state(spark, data_dir), changes(spark, data_dir), ACCOUNT_KEY)


def newer_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted changes that are new keys or newer than the stored version."""
    compacted = ch.compact(changes(spark, data_dir), ACCOUNT_KEY)
    kept = ch.newer_than_stored(compacted, state(spark, data_dir), ACCOUNT_KEY)
    return ch.mark_active(kept).select("account_id", "owner_id", "owner_name", "branch_code", "balance",
                                       "status", ID, TS, ACTIVE)


def state_log_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts are in the change log, the state table, or both.

    Keys of both tables are tagged and grouped once (combined map-side), so
    a hot account costs one row per task, and no join is needed.
    """
    log_keys = changes(spark, data_dir).where(F.col("account_id").isNotNull()).select(
        "account_id", F.lit(1).alias("_log"), F.lit(0).alias("_state"))
    state_keys = state(spark, data_dir).select("account_id", F.lit(0).alias("_log"), F.lit(1).alias("_state"))
    tagged = log_keys.unionByName(state_keys).groupBy("account_id").agg(
        F.max("_log").alias("_l"), F.max("_state").alias("_s"))
    membership = (F.when((F.col("_l") == 1) & (F.col("_s") == 1), "both")
                  .when(F.col("_l") == 1, "log_only").otherwise("state_only"))
    return tagged.select("account_id", membership.alias("membership"))


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and distinct accounts per event-time hour and op."""
    rows = changes(spark, data_dir)
    return rows.groupBy(F.date_trunc("hour", TS).alias("hour_start"), F.lower(OP).alias("op")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("account_id").alias("accounts")
    )


def approx_daily_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts changed per day (HyperLogLog++, 1% standard error)."""
    rows = changes(spark, data_dir)
    return rows.groupBy(F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("account_id", rsd=0.01).cast("double").alias("distinct_accounts"),
    )


def branch_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts and balances by branch and status with subtotals and a grand total."""
    snap = live_snapshot(spark, data_dir)
    rolled = snap.rollup("branch_code", "status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast("decimal(28,2)").alias("balance"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "branch").otherwise("total")
    return rolled.select(level.alias("level"), "branch_code", "status", "accounts", "balance")


def branch_balance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three balance ranks per branch, ties sharing a rank.

    The ``dense_rank() <= 3`` filter lets Spark insert a partial group limit
    before the shuffle, so each task forwards only its top ranks per branch.
    """
    snap = live_snapshot(spark, data_dir).where(F.col("branch_code").isNotNull() & F.col("balance").isNotNull())
    w = Window.partitionBy("branch_code").orderBy(F.col("balance").desc())
    ranked = snap.select("branch_code", "account_id", "balance", F.dense_rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= 3).select("branch_code", F.col("rank").cast("int"), "account_id", "balance")


def top_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten live accounts with the highest balance (ties by account id)."""
    snap = live_snapshot(spark, data_dir).where(F.col("balance").isNotNull())
    top = snap.orderBy(F.col("balance").desc(), F.col("account_id").asc()).limit(10)
    w = Window.orderBy(F.col("balance").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "balance", "owner_id")


def balance_row_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance one row before and two rows after each change, per account in version order.

    When one account holds more than a task's share of rows, offsets are
    computed over range partitions of (account, version), so the hot account
    is spread over many tasks instead of one window partition.
    """
    log = ch.drop_null_keys(ch.drop_before_images(changes(spark, data_dir)), ACCOUNT_KEY)
    rows = log.dropDuplicates()
    # Key weights are measured on the key column alone, before removing repeats.
    heavy = heavy_key(log.select("account_id"), ACCOUNT_KEY)
    # Distinct rows sharing a version and time are ordered by their other columns.
    tie = [OP, "ums_uid_", "owner_id", "owner_name", "branch_code", "balance", "status", "note", "opened_on", "updated_at"]
    narrow = rows.select("account_id", ID, TS, *[c for c in tie if c != "balance"], "balance")
    out = balanced_row_offsets(narrow, ["account_id"], [ID, TS, *tie], "balance",
                               {"prev_balance": -1, "next2_balance": 2}, heavy=heavy)
    return out.select("account_id", ID, "balance", "prev_balance", "next2_balance")


def balance_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-precision expressions over balances; division by zero gives NULL."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    b = F.col("balance").cast("double")
    days = F.datediff(F.to_date(TS), F.col("opened_on"))
    return rows.select(
        ID, "account_id",
        (-b).alias("neg"),
        (b * F.lit(1.5) + F.lit(10.0)).alias("scaled"),
        (b % F.lit(7.0)).alias("mod7"),
        days.cast("int").alias("days"),
        F.when(days != 0, b / days.cast("double")).alias("per_day"),
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness flags of the required columns (all, any)."""
    rows = changes(spark, data_dir)
    return rows.select(
        ID, OP, "account_id",
        steps.check_required(REQUIRED_FIELDS, "and").alias("complete_all"),
        steps.check_required(REQUIRED_FIELDS, "or").alias("complete_any"),
    )


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_NULL_`` to NULL, trimmed strings, decimals without trailing zeros."""
    rows = changes(spark, data_dir)
    return rows.select(
        ID, OP, "account_id",
        normalize_text("owner_name").alias("owner_name"),
        normalize_text("note").alias("note"),
        plain_decimal_text("balance").alias("balance_text"),
    )


def pair_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates with their before-image values as old-value columns."""
    old = ["balance", "status", "owner_name"]
    # Whole rows go in: rows that differ in other columns only are different changes.
    paired = ch.pair_before_after(changes(spark, data_dir), old)
    return paired.select(ID, TS, OP, "account_id", *old, *(f"ums_b_{c}" for c in old))


def note_text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose note matches each search term (wildcard, phrase or exact)."""
    rows = changes(spark, data_dir)
    modes, sums = [], []
    for i, term in enumerate(NOTE_TERMS):
        mode, hit = match_text(F.col("note"), term)
        modes.append(mode)
        sums.append(F.sum(hit.cast("bigint")).alias(f"_m{i}"))
    counts = rows.agg(*sums)
    entries = F.array(*[
        F.struct(F.lit(t).alias("term"), F.lit(m).alias("mode"), F.coalesce(F.col(f"_m{i}"), F.lit(0).cast("bigint")).alias("matches"))
        for i, (t, m) in enumerate(zip(NOTE_TERMS, modes))
    ])
    return counts.select(F.inline(entries))


def project_output_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output fields of a flow, renamed, with event time, version and op kept."""
    return steps.project_output(changes(spark, data_dir), ["account_id", ("balance", "current_balance"), "status"])


def sql_step_system_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user SQL step over the change stream that keeps the system columns."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    sql = "SELECT {system_columns}, account_id, upper(trim(status)) AS status_code, balance FROM account WHERE balance >= 1000"
    out = steps.sql_step(rows, sql, "account")
    return out.select(ID, TS, OP, "account_id", "status_code", "balance")


def sql_union_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL step with UNION ALL; every branch selects the system columns."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    sql = (
        "SELECT {system_columns}, account_id, 'large' AS band FROM account WHERE balance >= 10000 "
        "UNION ALL SELECT {system_columns}, account_id, 'frozen' AS band FROM account WHERE lower(status) = 'frozen'"
    )
    out = steps.sql_step(rows, sql, "account")
    return out.select(ID, TS, OP, "account_id", "band")


def split_writable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a relational target would refuse, with the first failing reason."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    checks = [
        ("null_key", F.col("account_id").isNull()),
        ("owner_name_too_long", F.char_length("owner_name") > 64),
        ("note_too_long", F.char_length("note") > 2000),
        ("balance_overflow", ~shaping.decimal_fits("balance", 12, 2)),
    ]
    checked = shaping.split_writable(rows, checks)
    root = run_folder(spark, "split_writable_rows")
    tables.write_part(checked.where("writable").drop("reason", "writable"), f"{root}/target", 1)
    tables.write_part(checked.where(~F.col("writable")), f"{root}/rejects", 1)
    return checked.select(ID, "account_id", "writable", "reason")


def source_sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose live snapshot differs from the stored state within a time window."""
    lo, hi = (F.lit(x).cast("timestamp") for x in RECONCILE_WINDOW)
    stamp = F.coalesce("updated_at", TS)
    source = live_snapshot(spark, data_dir).where((stamp >= lo) & (stamp < hi))
    sink = state(spark, data_dir).where((F.col(ACTIVE) == 1) & (stamp >= lo) & (stamp < hi))
    compare = ["owner_id", "owner_name", "branch_code", "balance", "status", "note", "opened_on"]
    return monitoring.reconcile(source, sink, ACCOUNT_KEY, compare)


def hot_account_report(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per UTC day, the accounts with the most changes and their share of the day's changes.

    Hot keys decide how merges and lookups must be partitioned; this report
    shows them day by day. Counts are combined map-side, and the
    ``row_number() <= top`` filter lets Spark limit each day's candidates
    before the shuffle.
    """
    rows = changes(spark, data_dir).where(F.col("account_id").isNotNull())
    per_account = rows.groupBy(F.to_date(TS).alias("day"), "account_id").agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("day").orderBy(F.col("changes").desc(), F.col("account_id").asc())
    ranked = per_account.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    totals = rows.groupBy(F.to_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("day_changes"))
    return ranked.join(totals, "day").select(
        "day", F.col("rank").cast("int"), "account_id", "changes",
        (F.col("changes") / F.col("day_changes")).alias("share"),
    )


# Reference SQL (DuckDB, tables as views of the same names) stating what the
# jobs above return; the tests compare each job with it.

_KEPT = "lower(ums_op_) <> 'b' AND account_id IS NOT NULL"
_LATEST = f"""(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE}) AS rn
      FROM account_changes WHERE {_KEPT})"""
_LATEST_AS_STATE = f"""(SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {STATE_TIE}) AS rn
      FROM account_changes WHERE {_KEPT})"""
_SNAPSHOT = f"(SELECT * FROM {_LATEST} WHERE rn = 1 AND lower(ums_op_) <> 'd')"

COMPACT_CHANGES_SQL = f"""
SELECT account_id, ums_id_, ums_ts_, ums_op_, owner_id, owner_name, branch_code, balance, status, note,
       opened_on, updated_at
FROM {_LATEST} WHERE rn = 1
"""

COMPACT_BY_EVENT_TIME_SQL = f"""
SELECT account_id, ums_id_, ums_ts_, ums_op_, balance, status
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_ts_ DESC, ums_id_ DESC, {RAW_TIE}) AS rn
      FROM account_changes WHERE {_KEPT}) WHERE rn = 1
"""

ACCOUNT_SNAPSHOT_ASOF_SQL = f"""
SELECT account_id, ums_id_, ums_ts_, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE}) AS rn
      FROM account_changes
      WHERE {_KEPT} AND ums_ts_ BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-20 00:00:00+00')
WHERE rn = 1 AND lower(ums_op_) <> 'd'
"""

BETWEEN_TIMES_WINDOW_SQL = """
SELECT * FROM account_changes
WHERE ums_ts_ BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-12 00:00:00+00'
"""

MARK_ACTIVE_RENAME_SQL = """
SELECT account_id, balance, ums_id_ AS row_version, ums_ts_ AS event_time,
       CAST(CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END AS INTEGER) AS ums_active_
FROM account_changes WHERE lower(ums_op_) <> 'b'
"""

PLAN_MERGE_ACTIONS_SQL = f"""
SELECT c.account_id, c.ums_id_, c.ums_op_, s.ums_id_ AS stored_id,
       CASE WHEN s.ums_id_ IS NULL THEN 'insert' WHEN c.ums_id_ > s.ums_id_ THEN 'update' ELSE 'stale' END AS action
FROM (SELECT * FROM {_LATEST} WHERE rn = 1) c LEFT JOIN account_state s ON c.account_id = s.account_id
"""

_STATE_COLS = ("account_id, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at, "
               "ums_id_, ums_ts_, ums_active_")
_CHANGE_AS_STATE = ("account_id, owner_id, owner_name, branch_code, balance, status, note, opened_on, updated_at, "
                    "ums_id_, ums_ts_, CAST(CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END AS INTEGER) AS ums_active_")

APPEND_ONLY_CHANGES_SQL = f"""
SELECT {_STATE_COLS} FROM account_state
UNION ALL
SELECT {_CHANGE_AS_STATE} FROM account_changes WHERE lower(ums_op_) <> 'b'
"""

UPSERT_WITHOUT_VERSION_SQL = f"""
SELECT {_CHANGE_AS_STATE} FROM {_LATEST_AS_STATE} WHERE rn = 1
UNION ALL
SELECT {_STATE_COLS} FROM account_state s
WHERE NOT EXISTS (SELECT 1 FROM account_changes c WHERE c.account_id = s.account_id AND lower(c.ums_op_) <> 'b')
"""

NEWER_ROWS_FILTER_SQL = f"""
SELECT account_id, owner_id, owner_name, branch_code, balance, status, ums_id_, ums_ts_,
       CAST(CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END AS INTEGER) AS ums_active_
FROM {_LATEST} c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM account_state s WHERE s.account_id = c.account_id AND s.ums_id_ >= c.ums_id_)
"""

STATE_LOG_KEY_SETS_SQL = """
SELECT coalesce(l.account_id, s.account_id) AS account_id,
       CASE WHEN l.account_id IS NOT NULL AND s.account_id IS NOT NULL THEN 'both'
            WHEN l.account_id IS NOT NULL THEN 'log_only' ELSE 'state_only' END AS membership
FROM (SELECT DISTINCT account_id FROM account_changes WHERE account_id IS NOT NULL) l
FULL OUTER JOIN (SELECT DISTINCT account_id FROM account_state) s ON l.account_id = s.account_id
"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ums_ts_))) AS hour_start, lower(ums_op_) AS op, count(*) AS changes,
       count(DISTINCT account_id) AS accounts
FROM account_changes GROUP BY 1, 2
"""

BRANCH_STATUS_ROLLUP_SQL = f"""
SELECT CASE grouping(branch_code, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'branch' ELSE 'total' END AS level,
       branch_code, status, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS balance
FROM {_SNAPSHOT} GROUP BY ROLLUP (branch_code, status)
"""

BRANCH_BALANCE_RANK_SQL = f"""
SELECT branch_code, CAST(rnk AS INTEGER) AS rank, account_id, balance
FROM (SELECT branch_code, account_id, balance,
             dense_rank() OVER (PARTITION BY branch_code ORDER BY balance DESC) AS rnk
      FROM {_SNAPSHOT} WHERE branch_code IS NOT NULL AND balance IS NOT NULL)
WHERE rnk <= 3
"""

TOP_BALANCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY balance DESC, account_id) AS INTEGER) AS rank, account_id, balance, owner_id
FROM {_SNAPSHOT} WHERE balance IS NOT NULL
ORDER BY balance DESC, account_id LIMIT 10
"""

BALANCE_ROW_OFFSET_SQL = f"""
SELECT account_id, ums_id_, balance,
       lag(balance, 1) OVER w AS prev_balance, lead(balance, 2) OVER w AS next2_balance
FROM (SELECT DISTINCT * FROM account_changes WHERE {_KEPT})
WINDOW w AS (PARTITION BY account_id ORDER BY ums_id_, ums_ts_, ums_op_ ASC NULLS FIRST, ums_uid_ ASC NULLS FIRST,
             owner_id ASC NULLS FIRST, owner_name ASC NULLS FIRST, branch_code ASC NULLS FIRST,
             balance ASC NULLS FIRST, status ASC NULLS FIRST, note ASC NULLS FIRST, opened_on ASC NULLS FIRST,
             updated_at ASC NULLS FIRST)
"""

BALANCE_ARITHMETIC_SQL = """
SELECT ums_id_, account_id, -CAST(balance AS DOUBLE) AS neg, CAST(balance AS DOUBLE) * 1.5 + 10 AS scaled,
       CAST(balance AS DOUBLE) % 7.0 AS mod7,
       CAST(date_diff('day', opened_on, CAST(timezone('UTC', ums_ts_) AS DATE)) AS INTEGER) AS days,
       CASE WHEN date_diff('day', opened_on, CAST(timezone('UTC', ums_ts_) AS DATE)) <> 0
            THEN CAST(balance AS DOUBLE) / date_diff('day', opened_on, CAST(timezone('UTC', ums_ts_) AS DATE)) END AS per_day
FROM account_changes WHERE lower(ums_op_) <> 'b'
"""

CHECK_REQUIRED_FIELDS_SQL = """
SELECT ums_id_, ums_op_, account_id,
       coalesce(owner_name <> '' AND branch_code <> '' AND note <> '', false) AS complete_all,
       coalesce(owner_name <> '', false) OR coalesce(branch_code <> '', false) OR coalesce(note <> '', false)
         AS complete_any
FROM account_changes
"""

NORMALIZE_VALUES_SQL = """
SELECT ums_id_, ums_op_, account_id,
       CASE WHEN owner_name = '_NULL_' THEN NULL ELSE regexp_replace(owner_name, '^\\s+|\\s+$', '', 'g') END AS owner_name,
       CASE WHEN note = '_NULL_' THEN NULL ELSE regexp_replace(note, '^\\s+|\\s+$', '', 'g') END AS note,
       regexp_replace(regexp_replace(CAST(balance AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '') AS balance_text
FROM account_changes
"""

PAIR_BEFORE_AFTER_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_changes)
SELECT u.ums_id_, u.ums_ts_, u.ums_op_, u.account_id, u.balance, u.status, u.owner_name,
       b.balance AS ums_b_balance, b.status AS ums_b_status, b.owner_name AS ums_b_owner_name
FROM d u JOIN d b ON u.ums_id_ = b.ums_id_ AND lower(b.ums_op_) = 'b'
WHERE lower(u.ums_op_) = 'u'
UNION ALL
SELECT ums_id_, ums_ts_, ums_op_, account_id, balance, status, owner_name,
       CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM d WHERE lower(ums_op_) IN ('i', 'd')
"""

NOTE_TEXT_MATCH_SQL = """
SELECT 'ka%' AS term, 'wildcard' AS mode, count(*) FILTER (WHERE note LIKE 'ka%') AS matches FROM account_changes
UNION ALL SELECT 'dan vos', 'phrase', count(*) FILTER (WHERE regexp_matches(note, '(^|\\W)dan vos($|\\W)')) FROM account_changes
UNION ALL SELECT 'mi', 'exact', count(*) FILTER (WHERE note = 'mi') FROM account_changes
UNION ALL SELECT 'ber_ost%', 'wildcard', count(*) FILTER (WHERE note LIKE 'ber_ost%') FROM account_changes
"""

PROJECT_OUTPUT_FIELDS_SQL = """
SELECT ums_ts_, ums_id_, ums_op_, account_id, balance AS current_balance, status FROM account_changes
"""

SQL_STEP_SYSTEM_COLUMNS_SQL = """
SELECT ums_id_, ums_ts_, ums_op_, account_id, upper(trim(status)) AS status_code, balance
FROM account_changes WHERE lower(ums_op_) <> 'b' AND balance >= 1000
"""

SQL_UNION_BRANCHES_SQL = """
SELECT ums_id_, ums_ts_, ums_op_, account_id, 'large' AS band FROM account_changes
WHERE lower(ums_op_) <> 'b' AND balance >= 10000
UNION ALL
SELECT ums_id_, ums_ts_, ums_op_, account_id, 'frozen' AS band FROM account_changes
WHERE lower(ums_op_) <> 'b' AND lower(status) = 'frozen'
"""

SPLIT_WRITABLE_ROWS_SQL = """
SELECT ums_id_, account_id, reason IS NULL AS writable, reason
FROM (SELECT ums_id_, account_id,
             CASE WHEN account_id IS NULL THEN 'null_key'
                  WHEN length(owner_name) > 64 THEN 'owner_name_too_long'
                  WHEN length(note) > 2000 THEN 'note_too_long'
                  WHEN abs(balance) >= 10000000000 THEN 'balance_overflow' END AS reason
      FROM account_changes WHERE lower(ums_op_) <> 'b')
"""

SOURCE_SINK_RECONCILE_SQL = f"""
WITH src AS (SELECT * FROM {_SNAPSHOT}
             WHERE coalesce(updated_at, ums_ts_) >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
               AND coalesce(updated_at, ums_ts_) < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
     snk AS (SELECT * FROM account_state WHERE ums_active_ = 1
             AND coalesce(updated_at, ums_ts_) >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
             AND coalesce(updated_at, ums_ts_) < TIMESTAMPTZ '2024-04-01 00:00:00+00')
SELECT coalesce(s.account_id, k.account_id) AS account_id,
       CASE WHEN k.account_id IS NULL THEN 'missing' WHEN s.account_id IS NULL THEN 'unexpected' ELSE 'mismatch' END
         AS status
FROM src s FULL OUTER JOIN snk k ON s.account_id = k.account_id
WHERE s.account_id IS NULL OR k.account_id IS NULL
   OR s.owner_id IS DISTINCT FROM k.owner_id
   OR trim(s.owner_name) IS DISTINCT FROM trim(k.owner_name)
   OR trim(s.branch_code) IS DISTINCT FROM trim(k.branch_code)
   OR round(s.balance, 3) IS DISTINCT FROM round(k.balance, 3)
   OR trim(s.status) IS DISTINCT FROM trim(k.status)
   OR trim(s.note) IS DISTINCT FROM trim(k.note)
   OR s.opened_on IS DISTINCT FROM k.opened_on
"""

HOT_ACCOUNT_REPORT_SQL = """
WITH per_account AS (
    SELECT CAST(timezone('UTC', ums_ts_) AS DATE) AS day, account_id, count(*) AS changes
    FROM account_changes WHERE account_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY changes DESC, account_id) AS rank FROM per_account),
totals AS (
    SELECT CAST(timezone('UTC', ums_ts_) AS DATE) AS day, count(*) AS day_changes
    FROM account_changes WHERE account_id IS NOT NULL GROUP BY 1)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.account_id, r.changes, r.changes / t.day_changes AS share
FROM ranked r JOIN totals t ON r.day = t.day WHERE r.rank <= 3
"""

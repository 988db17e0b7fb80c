"""Enrichment jobs: account changes joined to owners, stores and stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.model import ACTIVE, ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.operators import lookup as lk
from changeflow.plans.config import ACCOUNT_KEY, RAW_TIE, changes, load, state

OWNER_KEY = ["owner_id", "owner_name"]


def owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_owners")


def owner_inner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes enriched with owner attributes; changes without a matching owner dropped."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    out = lk.lookup(rows, owners(spark, data_dir), OWNER_KEY, ["city", "age", "tier"], how="inner")
    return out.select(ID, TS, OP, "account_id", "owner_id", "owner_name", "city", "age", "tier")


def owner_account_aggregate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes enriched with per-owner aggregates of the stored account table."""
    rows = ch.drop_before_images(changes(spark, data_dir))
    live = F.col(ACTIVE) == 1
    aggs = [
        F.count(F.lit(1)).alias("owner_accounts"),
        F.count(F.when(live, F.lit(1))).alias("owner_live"),
        F.sum(F.when(live, F.col("balance"))).cast("decimal(28,2)").alias("owner_balance"),
    ]
    stored = state(spark, data_dir).where(F.col("owner_id").isNotNull())
    out = lk.lookup_aggregates(rows, stored, ["owner_id"], aggs)
    return out.select(ID, OP, "account_id", "owner_id", "owner_accounts", "owner_live", "owner_balance")


def account_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit limit and risk level of each changed account from the wide-column store."""
    rows = ch.drop_before_images(changes(spark, data_dir)).select(ID, "account_id")
    cells = load(spark, data_dir, "account_cells")
    out = lk.lookup_by_row_key(rows, cells, "account_id", "f", ["credit_limit", "risk_level"])
    return out.select(
        ID, "account_id", "row_key",
        lk.integer_text(F.col("credit_limit"), trim=False).alias("credit_limit"),
        F.col("risk_level"),
    )


def account_limit_kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed account's limit from the key-value store (key ``acct_limit:<id>``)."""
    rows = ch.drop_before_images(changes(spark, data_dir)).select(ID, "account_id")
    key = F.concat(F.lit("acct_limit:"), F.col("account_id").cast("string"))
    out = lk.lookup_kv(rows, load(spark, data_dir, "kv_entries"), key)
    return out.select(ID, "account_id", lk.integer_text(F.col("_kv_value")).alias("limit_value"))


def owner_score_kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed JSON fields from the key-value store under ``owner:<id>:<branch>``."""
    rows = ch.drop_before_images(changes(spark, data_dir)).select(ID, "account_id", "owner_id", "branch_code")
    key = F.concat(F.lit("owner:"), F.col("owner_id").cast("string"), F.lit(":"), F.col("branch_code"))
    out = lk.lookup_kv(rows, load(spark, data_dir, "kv_entries"), key)
    fields = lk.json_fields(F.col("_kv_value"), {"score": "int", "level": "string"})
    return out.select(ID, "account_id", "owner_id", "branch_code", fields["score"].alias("score"), fields["level"].alias("level"))


def state_primary_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored version, time and active flag of each changed account."""
    rows = ch.drop_before_images(changes(spark, data_dir)).select(ID, OP, "account_id")
    stored = state(spark, data_dir).select(
        "account_id", F.col(ID).alias("stored_id"), F.col(TS).alias("stored_ts"), F.col(ACTIVE).alias("stored_active")
    )
    out = lk.lookup(rows, stored, ACCOUNT_KEY, ["stored_id", "stored_ts", "stored_active"])
    return out.select(ID, OP, "account_id", "stored_id", "stored_ts", "stored_active")


def union_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change batch plus stored rows sharing its keys, aligned to the batch columns."""
    batch = changes(spark, data_dir).select(ID, TS, OP, "account_id", "balance", "status", "note")
    out = lk.union_lookup(batch, state(spark, data_dir), ACCOUNT_KEY)
    return out.select("source", ID, TS, OP, "account_id", "balance", "status", "note")


def live_balance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live balances joined to owners, totalled by owner tier."""
    snap = ch.snapshot(changes(spark, data_dir), ACCOUNT_KEY)
    joined = lk.lookup(snap, owners(spark, data_dir), OWNER_KEY, ["tier"], how="inner")
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast("decimal(28,2)").alias("total_balance"),
    )


def owner_tier_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner counts and age statistics per tier, groups with more than five owners."""
    grouped = owners(spark, data_dir).groupBy("tier").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count_distinct("city").alias("cities"),
        F.sum("age").cast("bigint").alias("age_sum"),
        F.avg("age").cast("double").alias("age_avg"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
    )
    return grouped.where(F.col("owners") > 5)


OWNER_FILTER = (
    "((age BETWEEN 30 AND 50 AND tier IN ('gold', 'platinum')) OR city LIKE 'K%') "
    "AND NOT (tier IS NULL) AND owner_name NOT LIKE '% %'"
)


def owner_where_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner lookup table filtered by a boolean predicate before it is joined."""
    return owners(spark, data_dir).where(F.expr(OWNER_FILTER))


# Reference SQL (DuckDB, tables as views of the same names) stating what the
# jobs above return; the tests compare each job with it.

OWNER_INNER_LOOKUP_SQL = """
SELECT c.ums_id_, c.ums_ts_, c.ums_op_, c.account_id, c.owner_id, c.owner_name, o.city, o.age, o.tier
FROM account_changes c JOIN account_owners o ON c.owner_id = o.owner_id AND c.owner_name = o.owner_name
WHERE lower(c.ums_op_) <> 'b'
"""

OWNER_ACCOUNT_AGGREGATE_LOOKUP_SQL = """
SELECT c.ums_id_, c.ums_op_, c.account_id, c.owner_id, a.owner_accounts, a.owner_live, a.owner_balance
FROM account_changes c LEFT JOIN (
    SELECT owner_id, count(*) AS owner_accounts, count(*) FILTER (WHERE ums_active_ = 1) AS owner_live,
           CAST(sum(balance) FILTER (WHERE ums_active_ = 1) AS DECIMAL(28,2)) AS owner_balance
    FROM account_state WHERE owner_id IS NOT NULL GROUP BY owner_id) a ON c.owner_id = a.owner_id
WHERE lower(c.ums_op_) <> 'b'
"""

ACCOUNT_CELL_LOOKUP_SQL = """
WITH cells AS (
    SELECT row_key, qualifier, arg_max(cell_value, cell_version) AS v FROM account_cells
    WHERE family = 'f' AND qualifier IN ('credit_limit', 'risk_level') GROUP BY row_key, qualifier),
keyed AS (
    SELECT ums_id_, account_id, substr(md5(CAST(account_id AS VARCHAR)), 1, 4) || '_' || CAST(account_id AS VARCHAR) AS row_key
    FROM account_changes WHERE lower(ums_op_) <> 'b')
SELECT k.ums_id_, k.account_id, k.row_key,
       CASE WHEN regexp_full_match(l.v, '-?[0-9]+') THEN TRY_CAST(l.v AS BIGINT) END AS credit_limit,
       r.v AS risk_level
FROM keyed k
LEFT JOIN cells l ON l.row_key = k.row_key AND l.qualifier = 'credit_limit'
LEFT JOIN cells r ON r.row_key = k.row_key AND r.qualifier = 'risk_level'
"""

ACCOUNT_LIMIT_KV_LOOKUP_SQL = """
SELECT c.ums_id_, c.account_id,
       CASE WHEN regexp_full_match(trim(kv.entry_value), '-?[0-9]+') THEN TRY_CAST(trim(kv.entry_value) AS BIGINT) END
         AS limit_value
FROM account_changes c LEFT JOIN kv_entries kv ON kv.entry_key = 'acct_limit:' || CAST(c.account_id AS VARCHAR)
WHERE lower(c.ums_op_) <> 'b'
"""

OWNER_SCORE_KV_LOOKUP_SQL = """
SELECT c.ums_id_, c.account_id, c.owner_id, c.branch_code,
       CASE WHEN json_valid(kv.entry_value) AND json_type(kv.entry_value, '$.score') <> 'VARCHAR'
                 AND regexp_full_match(json_extract_string(kv.entry_value, '$.score'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(kv.entry_value, '$.score') AS INTEGER) END AS score,
       CASE WHEN json_valid(kv.entry_value) THEN json_extract_string(kv.entry_value, '$.level') END AS level
FROM account_changes c
LEFT JOIN kv_entries kv ON kv.entry_key = 'owner:' || CAST(c.owner_id AS VARCHAR) || ':' || c.branch_code
WHERE lower(c.ums_op_) <> 'b'
"""

STATE_PRIMARY_KEY_LOOKUP_SQL = """
SELECT c.ums_id_, c.ums_op_, c.account_id, s.ums_id_ AS stored_id, s.ums_ts_ AS stored_ts, s.ums_active_ AS stored_active
FROM account_changes c LEFT JOIN account_state s ON c.account_id = s.account_id
WHERE lower(c.ums_op_) <> 'b'
"""

UNION_LOOKUP_ROWS_SQL = """
SELECT 'batch' AS source, ums_id_, ums_ts_, ums_op_, account_id, balance, status, note FROM account_changes
UNION ALL
SELECT 'stored', ums_id_, ums_ts_, 'i', account_id, balance, status, note FROM account_state s
WHERE account_id IN (SELECT account_id FROM account_changes WHERE account_id IS NOT NULL)
"""

LIVE_BALANCE_BY_TIER_SQL = f"""
WITH snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE}) AS rn
                   FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL)
    WHERE rn = 1 AND lower(ums_op_) <> 'd')
SELECT o.tier, count(*) AS accounts, CAST(sum(s.balance) AS DECIMAL(28,2)) AS total_balance
FROM snap s JOIN account_owners o ON s.owner_id = o.owner_id AND s.owner_name = o.owner_name
GROUP BY o.tier
"""

OWNER_TIER_AGGREGATE_SQL = """
SELECT tier, count(*) AS owners, count(DISTINCT city) AS cities, CAST(sum(age) AS BIGINT) AS age_sum,
       CAST(avg(age) AS DOUBLE) AS age_avg, min(age) AS age_min, max(age) AS age_max
FROM account_owners GROUP BY tier HAVING count(*) > 5
"""

OWNER_WHERE_FILTER_SQL = """
SELECT * FROM account_owners
WHERE ((age BETWEEN 30 AND 50 AND tier IN ('gold', 'platinum')) OR city LIKE 'K%')
  AND NOT (tier IS NULL) AND owner_name NOT LIKE '% %'
"""

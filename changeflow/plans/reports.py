"""Reports on stored accounts: owners by what they hold, balance bands, totals and branch coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.model import ACTIVE, DELETE, ID, OP, TS
from changeflow.operators import changes as ch
from changeflow.plans.config import RAW_TIE, changes, load, state
from changeflow.session import run_folder
from changeflow.sinks import tables

# Balance bands: name, lowest balance and the balance where the next band starts.
BALANCE_BANDS = [("overdrawn", None, 0), ("small", 0, 1_000), ("medium", 1_000, 10_000), ("large", 10_000, None)]
OWNER_COLUMNS = ["owner_id", "owner_name", "city", "tier"]


def live_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return state(spark, data_dir).where(F.col(ACTIVE) == 1)


def owners_without_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners that hold no live account, to clean up customer records."""
    owners = load(spark, data_dir, "account_owners").select(OWNER_COLUMNS)
    return owners.join(live_accounts(spark, data_dir).select("owner_id"), "owner_id", "left_anti")


def owners_with_frozen_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners that hold at least one frozen live account, to contact them."""
    frozen = live_accounts(spark, data_dir).where("status = 'frozen'").select("owner_id")
    return load(spark, data_dir, "account_owners").select(OWNER_COLUMNS).join(frozen, "owner_id", "left_semi")


def balance_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts and their balance per balance band.

    Accounts are summed per balance first, so the range join to the few bands
    sees each balance once.
    """
    bands = F.broadcast(spark.createDataFrame(BALANCE_BANDS, "band string, lowest int, below int"))
    per_balance = live_accounts(spark, data_dir).where("balance IS NOT NULL").groupBy("balance").agg(F.count("*").alias("n"))
    inside = (F.col("lowest").isNull() | (F.col("balance") >= F.col("lowest"))) & (
        F.col("below").isNull() | (F.col("balance") < F.col("below")))
    return per_balance.join(bands, inside).groupBy("band").agg(
        F.sum("n").alias("accounts"), F.sum(F.col("balance") * F.col("n")).cast("decimal(28,2)").alias("balance"))


def branch_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts by branch and status, by each alone, and in total; ``level`` tells which."""
    level = F.element_at(F.array(*map(F.lit, ("detail", "branch", "status", "total"))), (F.grouping_id() + 1).cast("int"))
    counted = live_accounts(spark, data_dir).cube("branch_code", "status").agg(level.alias("level"), F.count("*").alias("accounts"))
    return counted.select("level", "branch_code", "status", "accounts")


GROUPINGS = ["tier+branch_code+status", "tier+branch_code", "tier+status", "tier", "branch_code+status", "branch_code", "status", "total"]


def live_balance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts and balances by owner tier, branch and status, with every combination of subtotals."""
    live = ch.snapshot(changes(spark, data_dir).select("account_id", ID, TS, OP, "owner_id", "owner_name", "branch_code", "balance", "status"),
                       ["account_id"])
    owners = load(spark, data_dir, "account_owners").select("owner_id", "owner_name", "tier")
    name = F.element_at(F.array(*map(F.lit, GROUPINGS)), (F.grouping_id() + 1).cast("int"))
    cube = live.join(owners, ["owner_id", "owner_name"], "left").cube("tier", "branch_code", "status").agg(
        name.alias("grouped_by"), F.count("*").alias("accounts"), F.sum("balance").cast("decimal(28,2)").alias("balance"))
    return cube.select("grouped_by", "tier", "branch_code", "status", "accounts", "balance")


CLOSING_DAYS = ("2024-03-01", "2024-03-31")


def closing_balances(log: DataFrame, first: str, last: str) -> DataFrame:
    """Live accounts and total balance per branch at the end of every day, from the changes up to then.

    An account only moves totals on days when its newest version changes: it
    leaves the old branch and enters the new one. Running sums of these moves
    over the days give the totals, so accounts are never repeated per day.
    """
    rows = ch.drop_null_keys(ch.drop_before_images(log), ["account_id"]).where(F.col(TS) < F.date_add(F.lit(last), 1))
    version = F.struct(ID, TS, ch.op_is(DELETE).alias("deleted"), "balance", "branch_code")
    daily = rows.groupBy("account_id", F.greatest(F.to_date(TS), F.lit(first).cast("date")).alias("day")).agg(F.max(version).alias("v"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    known = daily.withColumn("new", F.max("v").over(by_day)).withColumn(
        "old", F.max("v").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    moves = F.filter(F.array(F.struct(F.lit(1).alias("n"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("n"), F.col("old").alias("v"))),
                     lambda m: m["v"].isNotNull() & ~m["v"]["deleted"])
    moved = known.select("day", F.inline(moves)).groupBy("day", "v.branch_code").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("v.balance").isNotNull(), F.col("n"))).alias("known"),
        F.sum(F.col("v.balance") * F.col("n")).alias("balance"))
    calendar = moved.select("branch_code").distinct().withColumn("day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    running = Window.partitionBy("branch_code").orderBy("day")
    totals = moved.unionByName(calendar, allowMissingColumns=True).groupBy("branch_code", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "known", "balance")]).select(
        "day", "branch_code", *[F.sum(c).over(running).alias(c) for c in ("n", "known", "balance")])
    return totals.where("n > 0").select("day", "branch_code", F.col("n").alias("accounts"),
                                        F.when(F.col("known") > 0, F.col("balance")).cast("decimal(28,2)").alias("balance_total"))


def daily_closing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing totals per branch for every day of the month, written to a new folder."""
    closing = closing_balances(changes(spark, data_dir), *CLOSING_DAYS)
    return spark.read.parquet(tables.write_new(closing, run_folder(spark, "daily_closing_balance_job")))


def branch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches of live accounts, by whether the change log mentions them, to find branches that stopped sending."""
    stored = live_accounts(spark, data_dir).select("branch_code")
    logged = changes(spark, data_dir).select("branch_code")
    return stored.intersect(logged).withColumn("coverage", F.lit("changed")).unionByName(
        stored.subtract(logged).withColumn("coverage", F.lit("silent")))


# Reference SQL for the tests.

OWNERS_WITHOUT_ACCOUNTS_SQL = """
SELECT owner_id, owner_name, city, tier FROM account_owners o
WHERE NOT EXISTS (SELECT 1 FROM account_state s WHERE s.ums_active_ = 1 AND s.owner_id = o.owner_id)
"""

OWNERS_WITH_FROZEN_ACCOUNTS_SQL = """
SELECT owner_id, owner_name, city, tier FROM account_owners
WHERE owner_id IN (SELECT owner_id FROM account_state WHERE ums_active_ = 1 AND status = 'frozen')
"""

BALANCE_BAND_REPORT_SQL = """
SELECT CASE WHEN balance < 0 THEN 'overdrawn' WHEN balance < 1000 THEN 'small' WHEN balance < 10000 THEN 'medium'
            ELSE 'large' END AS band,
       count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS balance
FROM account_state WHERE ums_active_ = 1 AND balance IS NOT NULL GROUP BY 1
"""

BRANCH_STATUS_CUBE_SQL = """
SELECT CASE grouping(branch_code, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'branch' WHEN 2 THEN 'status' ELSE 'total' END AS level,
       branch_code, status, count(*) AS accounts
FROM account_state WHERE ums_active_ = 1 GROUP BY GROUPING SETS ((branch_code, status), (branch_code), (status), ())
"""

BRANCH_COVERAGE_SQL = """
SELECT DISTINCT branch_code,
       CASE WHEN EXISTS (SELECT 1 FROM account_changes c WHERE c.branch_code IS NOT DISTINCT FROM s.branch_code)
            THEN 'changed' ELSE 'silent' END AS coverage
FROM account_state s WHERE ums_active_ = 1
"""

LIVE_BALANCE_CUBE_SQL = f"""
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, ums_ts_ DESC, {RAW_TIE.replace("ums_uid_ DESC NULLS LAST, ", "")}) AS rn
    FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL)
SELECT CASE WHEN grouping(tier, branch_code, status) = 7 THEN 'total' ELSE concat_ws('+',
           CASE WHEN grouping(tier) = 0 THEN 'tier' END, CASE WHEN grouping(branch_code) = 0 THEN 'branch_code' END,
           CASE WHEN grouping(status) = 0 THEN 'status' END) END AS grouped_by,
       tier, branch_code, status, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM latest l LEFT JOIN account_owners o ON l.owner_id = o.owner_id AND l.owner_name = o.owner_name
WHERE rn = 1 AND lower(ums_op_) <> 'd' GROUP BY CUBE (tier, branch_code, status)
"""

DAILY_CLOSING_BALANCE_JOB_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
closing AS (
    SELECT d.day, c.*, row_number() OVER (PARTITION BY d.day, account_id ORDER BY ums_id_ DESC, ums_ts_ DESC,
        lower(ums_op_) = 'd' DESC, balance DESC NULLS LAST, branch_code DESC NULLS LAST) AS rn
    FROM days d JOIN account_changes c ON c.ums_ts_ < d.day + INTERVAL 1 DAY
    WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL)
SELECT day, branch_code, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance_total
FROM closing WHERE rn = 1 AND lower(ums_op_) <> 'd' GROUP BY day, branch_code
"""

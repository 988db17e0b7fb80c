"""Totals kept current over many batches, and quarantined changes delivered again."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from changeflow.model import MESSAGE_SCHEMA
from changeflow.plans.streams import ACCOUNT_CHANGES_SCHEMA, BRANCH_BALANCE_STREAM_SQL, account_flow
from changeflow.session import read_table
from changeflow.streaming.flows import FlowRunner
from changeflow.streaming.totals import GroupTotals
from pyspark.sql import types as T
from tests.compare import diff, duck, duck_rows, spark_rows


def balances(spark, root, compact_every=10):
    return GroupTotals(spark, str(root), "account_id", "branch_code", "balance", T.DataType.fromDDL(ACCOUNT_CHANGES_SCHEMA), compact_every)


def test_totals_do_not_depend_on_batches(spark, odd, tmp_path):
    changes = read_table(spark, odd, "account_changes")
    totals = balances(spark, tmp_path, compact_every=2)
    for batch_id, part in enumerate([2, 0, 1, 0]):
        batch = changes.where(f"pmod(xxhash64(ums_id_, ums_uid_), 3) = {part}")
        totals.process(batch, batch_id)
    totals.process(batch, 3)
    got, want = spark_rows(totals.current()), duck_rows(duck(odd), BRANCH_BALANCE_STREAM_SQL)
    assert got == want, diff(got, want)


def test_moved_and_closed_accounts_leave_their_branch(spark, tmp_path):
    totals = balances(spark, tmp_path)

    def send(batch_id, *rows):
        data = [(v, datetime(2024, 1, 1), op, key, branch, amount and Decimal(amount)) for v, op, key, branch, amount in rows]
        totals.process(spark.createDataFrame(
            data, "ums_id_ long, ums_ts_ timestamp, ums_op_ string, account_id long, branch_code string, balance decimal(18,2)"), batch_id)
        return {r.branch_code: (r.rows, r.total) for r in totals.delivered().where(f"batch_id = {batch_id}").collect()}

    assert send(0, (1, "i", 1, "A", "5"), (1, "i", 2, "A", None), (1, "i", 3, None, "7")) == {"A": (2, Decimal(5)), None: (1, Decimal(7))}
    assert send(1, (3, "u", 1, "B", "6"), (2, "u", 1, "C", "9")) == {"A": (1, Decimal(0)), "B": (1, Decimal(6))}
    assert send(2, (2, "u", 1, "C", "9"), (2, "D", 3, None, "7")) == {None: (0, Decimal(0))}
    assert {tuple(r) for r in totals.current().collect()} == {("A", 1, None), ("B", 1, Decimal(6))}


def test_second_redrive_finds_nothing(spark, sf001, tmp_path):
    runner = FlowRunner(spark, [account_flow()], str(tmp_path))
    runner.process(spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(sf001, "envelope_messages.parquet")), 0)
    before = runner.state("account").count()
    recovered = spark_rows(runner.redrive("account", 0))
    assert recovered and spark_rows(runner.redrive("account", 0)) == recovered
    state = spark_rows(runner.state("account"))
    assert not recovered - state and sum(state.values()) >= before
    assert runner.redrive("account", 1).isEmpty()
    runner.state_table(account_flow()).compact(1)
    assert spark_rows(runner.state("account")) == state
    report = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/account/redrives").collect()
    assert {r.recovered for r in report} == {sum(recovered.values()), 0}
    assert len({r.recovered + r.outdated for r in report}) == 1 == len({r.unrecoverable for r in report})

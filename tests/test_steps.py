"""SQL steps over a few made-up changes."""

from __future__ import annotations

import pytest

from changeflow.operators.steps import sql_step


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(1, "2024-03-01", "i", 7, 10.0), (2, "2024-03-02", "u", 7, 30.0), (3, "2024-03-03", "i", 8, 5.0)],
        "ums_id_ long, ums_ts_ string, ums_op_ string, account_id long, balance double")


def test_multiplied_columns_keep_system_columns(rows):
    out = sql_step(rows, "SELECT {system_columns}, balance * 2 AS twice FROM account", "account")
    assert {(r["ums_id_"], r["ums_op_"], r["twice"]) for r in out.collect()} == {(1, "i", 20.0), (2, "u", 60.0), (3, "i", 10.0)}


def test_subquery_in_a_filter(rows):
    sql = """SELECT {system_columns}, account_id FROM account
             WHERE account_id IN (SELECT account_id FROM account WHERE balance > 20)"""
    assert {r["ums_id_"] for r in sql_step(rows, sql, "account").collect()} == {1, 2}


def test_grouping_says_how_to_run_it(rows):
    sql = "SELECT account_id, sum(balance) AS total FROM account GROUP BY account_id"
    with pytest.raises(ValueError, match="carry_system=False"):
        sql_step(rows, sql, "account")
    assert {tuple(r) for r in sql_step(rows, sql, "account", carry_system=False).collect()} == {(7, 40.0), (8, 5.0)}

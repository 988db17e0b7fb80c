"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb

from changeflow.plans import accounts


def test_daily_distinct_accounts_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(
        "SELECT CAST(ums_ts_ AT TIME ZONE 'UTC' AS DATE), count(DISTINCT account_id) "
        f"FROM read_parquet('{os.path.join(sf001, 'account_changes.parquet')}') GROUP BY 1"
    ).fetchall())
    for r in accounts.approx_daily_distinct_accounts(spark, sf001).collect():
        assert abs(r["distinct_accounts"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]

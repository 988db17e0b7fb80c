"""Physical plans: pushed filters, pruned columns and partitions, map-side combining, no Python."""

from __future__ import annotations

import os
import tempfile

from changeflow.plans import accounts, lookups, messages
from changeflow.sources import archive


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_filter_reaches_the_scan(spark, sf001):
    text = plan(accounts.between_times_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(ums_ts_), GreaterThanOrEqual(ums_ts_" in text


def test_compaction_combines_map_side_without_python(spark, sf001):
    text = plan(accounts.compact_changes(spark, sf001))
    assert "partial_max" in text
    assert "Python" not in text


def test_lookup_reads_only_needed_columns(spark, sf001):
    text = plan(lookups.owner_inner_lookup(spark, sf001))
    assert "ReadSchema: struct<owner_id:bigint,owner_name:string,city:string,age:int,tier:string>" in text
    assert "Python" not in text


def test_decoding_stays_in_the_jvm(spark, sf001):
    for df in (messages.decode_envelopes(spark, sf001), messages.cast_txn_lenient(spark, sf001)):
        assert "Python" not in plan(df)


def test_rank_filter_limits_groups_before_the_shuffle(spark, sf001):
    text = plan(accounts.branch_balance_rank(spark, sf001))
    assert "WindowGroupLimit" in text


def test_archive_replay_skips_row_groups(spark, sf001):
    stored = archive.Archive(spark, os.path.join(tempfile.mkdtemp(prefix="archive-"), "archive"))
    stored.append(archive.archive_rows(messages.messages(spark, sf001)), 0)
    replay = stored.read("mysql.core01.bank.account", "2024-03-10 00:00:00", "2024-03-11 00:00:00")
    text = replay._jdf.queryExecution().sparkPlan().toString()
    pushed = text[text.index("PushedFilters: ["):].split("]", 1)[0]
    assert "LessThanOrEqual(min_ts" in pushed and "IsNotNull(max_ts)" in pushed
    assert replay.count() > 0

"""Streaming flows across several micro-batches, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.model import MESSAGE_SCHEMA
from changeflow.plans.streams import ACCOUNT_CHANGES_SCHEMA, account_flow, archive_topic, owner_lookup_enrich_stream
from changeflow.streaming import sources
from changeflow.streaming.flows import FlowRunner
from changeflow.streaming.joins import hold_and_retry, retain
from tests import brute
from tests.compare import diff, norm, spark_rows


def test_flow_resumes_from_checkpoint_and_ignores_replays(spark, sf001):
    work = tempfile.mkdtemp(prefix="flow-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    table = pq.read_table(os.path.join(sf001, "envelope_messages.parquet"))
    half = table.num_rows // 2
    runner = FlowRunner(spark, [account_flow()], os.path.join(work, "out"))
    checkpoint = os.path.join(work, "checkpoint")

    pq.write_table(table.slice(0, half), os.path.join(inbox, "part-0.parquet"))
    stream = sources.message_file_stream(spark, inbox, "part-*.parquet", max_files_per_trigger=1)
    runner.start(stream, checkpoint).awaitTermination()
    first = runner.state("account").count()

    # A later file repeats part of the first one, as a redelivery would.
    pq.write_table(table.slice(half - 100), os.path.join(inbox, "part-1.parquet"))
    stream = sources.message_file_stream(spark, inbox, "part-*.parquet", max_files_per_trigger=1)
    runner.start(stream, checkpoint).awaitTermination()

    got = spark_rows(runner.state("account"))
    want = Counter(tuple(norm(v) for v in r) for r in brute.account_state(sf001))
    assert first > 0
    assert got == want, diff(got, want)
    assert runner.stats().select("batch_id").distinct().count() == 2


def test_replayed_batch_leaves_state_unchanged(spark, sf001):
    work = tempfile.mkdtemp(prefix="flow-")
    runner = FlowRunner(spark, [account_flow()], work)
    batch = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(sf001, "envelope_messages.parquet"))
    runner.process(batch, 0)
    once = spark_rows(runner.state("account"))
    runner.process(batch, 0)
    runner.process(batch, 1)
    assert spark_rows(runner.state("account")) == once


def test_stream_reads_a_table_kept_as_part_files(spark, tmp_path):
    schema = T.DataType.fromDDL(ACCOUNT_CHANGES_SCHEMA)
    row = dict.fromkeys(schema.names) | {"ums_op_": "i", "owner_name": "Ann"}
    changes = [row | {"ums_id_": i, "account_id": i, "owner_id": i % 2} for i in range(6)]
    spark.createDataFrame(changes, schema).repartition(3).write.parquet(f"{tmp_path}/account_changes.parquet")
    spark.createDataFrame([(1, "Ann", "Oslo", 40, "gold")], "owner_id long, owner_name string, city string, age int, tier string"
                          ).write.parquet(f"{tmp_path}/account_owners.parquet")
    got = owner_lookup_enrich_stream(spark, str(tmp_path)).select("account_id", "city").collect()
    assert sorted(map(tuple, got)) == [(i, "Oslo" if i % 2 else None) for i in range(6)]


def test_hold_and_retry_emits_holds_and_expires(spark):
    schema = "uid string, ums_ts_ string, k int"
    new = spark.createDataFrame(
        [("a", "2024-03-02 00:00:00", 1), ("b", "2024-03-02 00:00:00", 2)], schema
    ).withColumn("ums_ts_", F.col("ums_ts_").cast("timestamp"))
    held = spark.createDataFrame([("c", "2024-03-01 00:00:00", 3)], schema).withColumn(
        "ums_ts_", F.col("ums_ts_").cast("timestamp"))
    lookup = spark.createDataFrame([(1, "x")], "k int, name string")

    def enrich(df):
        return df.join(lookup, "k", "left")

    result = hold_and_retry(new, held, [enrich], F.col("name").isNotNull(), 3600, "alert", ["uid"])
    assert [r["uid"] for r in result.ready.collect()] == ["a"]
    assert [r["uid"] for r in result.alerts.collect()] == ["c"]
    assert [r["uid"] for r in result.held.collect()] == ["b"]
    assert set(result.held.columns) == {"uid", "ums_ts_", "k"}


def test_retain_evicts_rows_before_horizon_minus_retention(spark):
    schema = "ums_ts_ string, k int"
    buf = spark.createDataFrame([("2024-03-01 00:00:00", 1), ("2024-03-03 00:00:00", 2)], schema)
    buf = buf.withColumn("ums_ts_", F.col("ums_ts_").cast("timestamp"))
    new = buf.limit(0)
    kept = retain(buf, new, dt.datetime(2024, 3, 3, 12), 24 * 3600)
    assert [r["k"] for r in kept.collect()] == [2]


def test_state_table_merges_on_read_and_compacts(spark):
    from changeflow.operators import changes as ch
    from changeflow.sinks.state import StateTable

    schema = "k string, v int, ums_id_ bigint, ums_ts_ timestamp, ums_op_ string"
    state_schema = T.DataType.fromDDL("k string, v int, ums_id_ bigint, ums_ts_ timestamp, ums_active_ int")
    t0 = dt.datetime(2024, 3, 1)
    batches = [
        [("a", 1, 1, t0, "i"), ("b", 1, 1, t0, "i")],
        [("a", 2, 3, t0, "u"), ("b", 9, 1, t0, "u")],
        [("a", 5, 2, t0, "u"), ("c", 1, 4, t0, "d")],
    ]
    table = StateTable(spark, tempfile.mkdtemp(prefix="state-"), ["k"], state_schema)
    table.initialize(spark.createDataFrame([("b", 0, 1, t0, 1)], state_schema))
    expected = spark.createDataFrame([("b", 0, 1, t0, 1)], state_schema)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        table.append(ch.mark_active(ch.compact(df, ["k"])), i)
        expected = ch.merge_changes(expected, df, ["k"])
        if i == 1:
            table.compact(i + 1)
    assert spark_rows(table.read()) == spark_rows(expected)
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 2), ("b", 0), ("c", 1)]


def test_compaction_rewrites_only_touched_slices(spark):
    from changeflow.sinks.state import StateTable

    schema = T.DataType.fromDDL("k int, ums_id_ bigint, ums_ts_ timestamp, ums_active_ int")
    t0 = dt.datetime(2024, 3, 1)
    table = StateTable(spark, tempfile.mkdtemp(prefix="slices-"), ["k"], schema, slices=16)
    table.initialize(spark.createDataFrame([(k, 1, t0, 1) for k in range(200)], schema))
    before = dict(table._base()[1])
    for batch in range(4):
        table.append(spark.createDataFrame([(7, 2 + batch, t0, 1), (1000, 2, t0, 0)], schema), batch)
        table.compact(batch + 1)
        table.compact(batch + 1)  # a repeated run
    after = dict(table._base()[1])
    assert len(before) == len(after) == 16 and sum(before[s] != after[s] for s in before) <= 2
    rows = {r["k"]: r["ums_id_"] for r in table.read().collect()}
    assert rows == {**dict.fromkeys(range(200), 1), 7: 5, 1000: 2}


def test_interval_join_of_two_streams(spark):
    from changeflow.streaming.joins import interval_join

    work = tempfile.mkdtemp(prefix="ijoin-")
    left_dir, right_dir = os.path.join(work, "left"), os.path.join(work, "right")
    schema = "k int, ts timestamp, v string"
    t0 = dt.datetime(2024, 3, 1, 12)
    spark.createDataFrame([(1, t0, "a"), (2, t0, "b")], schema).write.parquet(left_dir)
    spark.createDataFrame([(1, t0 + dt.timedelta(minutes=5), "x"), (2, t0 + dt.timedelta(hours=5), "y")],
                          schema).write.parquet(right_dir)
    left = spark.readStream.schema(schema).parquet(left_dir)
    right = spark.readStream.schema(schema).parquet(right_dir)
    joined = interval_join(left, right, ["k"], "ts", "ts", 0, 600)
    out = os.path.join(work, "out")
    q = (joined.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert [(r["k"], r["v"], r["r_v"]) for r in spark.read.parquet(out).collect()] == [(1, "a", "x")]


def test_row_exactly_on_the_timeout_boundary_expires(spark):
    schema = "uid string, ums_ts_ string, k int"
    new = spark.createDataFrame([("n", "2024-03-02 00:00:00", 9)], schema).withColumn(
        "ums_ts_", F.col("ums_ts_").cast("timestamp"))
    held = spark.createDataFrame(
        [("edge", "2024-03-01 23:00:00", 1), ("inside", "2024-03-01 23:00:01", 2)], schema
    ).withColumn("ums_ts_", F.col("ums_ts_").cast("timestamp"))
    result = hold_and_retry(new, held, [], F.lit(False), 3600, "send", ["uid"])
    assert sorted(r["uid"] for r in result.ready.collect()) == ["edge"]
    assert sorted(r["uid"] for r in result.held.collect()) == ["inside", "n"]


def test_archive_stream_resumes_without_losing_or_doubling(spark, sf001):
    work = tempfile.mkdtemp(prefix="archive-stream-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    table = pq.read_table(os.path.join(sf001, "envelope_messages.parquet"))
    # Later rows may carry older broker times (a lagging partition), and the
    # second file repeats part of the first (redelivered copies).
    ordered = table.sort_by([("msg_ts", "descending")])
    half = ordered.num_rows // 2
    pq.write_table(ordered.slice(0, half), os.path.join(inbox, "part-0.parquet"))

    def run():
        stream = sources.message_file_stream(spark, inbox, "part-*.parquet")
        return archive_topic(spark, stream, work)

    run()
    pq.write_table(ordered.slice(half - 50), os.path.join(inbox, "part-1.parquet"))
    stored = run()
    got = Counter((r["msg_topic"], r["msg_partition"], r["msg_offset"]) for r in stored.open(stored.index()).collect())
    want = {(r[5], r[6], r[7]) for r in brute.archived(sf001)}
    assert set(got) == want
    assert max(got.values()) == 1


def test_heartbeat_only_batch_gives_zero_count_progress(spark):
    import json

    # A made-up heartbeat envelope for the account table.
    body = json.dumps({
        "protocol": {"type": "data_increment_heartbeat"},
        "schema": {"namespace": "mysql.core01.bank.account.3.0.0",
                   "fields": [{"name": "ums_ts_", "type": "datetime", "nullable": False}]},
        "payload": [{"tuple": ["2024-03-05 10:00:00.000000"]}],
    })
    batch = spark.createDataFrame(
        [("t", 0, 1, "data_increment_heartbeat.mysql.core01.bank.account.3.0.0", body, dt.datetime(2024, 3, 5, 10))],
        MESSAGE_SCHEMA)
    runner = FlowRunner(spark, [account_flow()], tempfile.mkdtemp(prefix="idle-"))
    runner.process(batch, 0)
    rows = runner.stats().collect()
    assert [(r["flow"], r["rows"], r["protocol"], r["max_ts"]) for r in rows] == [
        ("account", 0, "data_increment_heartbeat", dt.datetime(2024, 3, 5, 10))]

"""Odd rows keep their meaning: values and messages made up for the tests, and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.functions.times import parse_epoch_digits
from changeflow.operators.changes import snapshot
from changeflow.operators.routing import route_messages
from changeflow.plans import accounts, streams
from changeflow.session import read_table
from changeflow.sinks.shaping import encode_envelopes
from changeflow.sources import envelope
from changeflow.streaming import flows


def test_pairing_keeps_rows_that_differ_elsewhere(spark, odd):
    changes = read_table(spark, odd, "account_changes")
    op = F.lower("ums_op_")
    distinct = changes.distinct()
    before = distinct.where(op == "b").groupBy("ums_id_").count()
    updates = distinct.where(op == "u").join(before, "ums_id_").agg(F.sum("count")).first()[0]
    assert accounts.pair_before_after(spark, odd).count() == updates + distinct.where(op.isin("i", "d")).count()


def test_held_rows_are_not_sent_too(spark, odd):
    rows = read_table(spark, odd, "account_changes").where("ums_op_ IS NULL OR lower(ums_op_) != 'b'").count()
    assert streams.hold_and_retry_timeout(spark, odd).count() == rows


def test_unreadable_messages_are_quarantined(spark, odd, tmp_path):
    flow = streams.account_flow()
    messages = read_table(spark, odd, "envelope_messages")
    runner = flows.FlowRunner(spark, [flow], str(tmp_path))
    runner.process(messages, 0)
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/{flow.name}/rejects")
    routed = envelope.select_protocols(envelope.select_namespace(envelope.with_routing(messages), flow.table), flow.protocols)
    bad = routed.where("NOT readable").select("msg_topic", "msg_partition", "msg_offset").distinct().count()
    assert bad > 0 and rejects.where("reason = 'unreadable'").select("msg_topic", "msg_partition", "msg_offset").distinct().count() == bad


def test_snapshot_keeps_a_key_without_an_operation(spark):
    rows = spark.createDataFrame([(1, 5, None, None), (2, 5, None, "d"), (3, 5, None, "u")],
                                 "k long, ums_id_ long, ums_ts_ timestamp, ums_op_ string")
    assert {r.k for r in snapshot(rows, ["k"]).collect()} == {1, 3}


@pytest.mark.parametrize(("kind", "cell", "ok"), [
    ("long", "42\n", False), ("long", "42", True), ("decimal", "1." + "1" * 19, False), ("decimal", "1." + "1" * 18, True)])
def test_strict_cells(spark, kind, cell, ok):
    assert spark.range(1).select(envelope.strict_cell_ok(F.lit(kind), F.lit(cell))).first()[0] is ok


def test_long_epochs_are_not_cut(spark):
    row = spark.range(1).select(*(F.unix_millis(parse_epoch_digits(F.lit(t))) for t in ("1710000000", "17100000000000000"))).first()
    assert tuple(row) == (1710000000000, 17100000000000)


def test_messages_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select("id", F.col("id").alias("ums_id_"))
    partitions, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("8", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append({r.msg_value for r in encode_envelopes(rows, "a.b.c.d", "data_increment_data").collect()})
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert found[0] == found[1]


def test_routing_changes_the_schema_namespace_only(spark):
    body = ('{"namespace":"x","schema":{"fields":[{"name":"namespace","type":"string"}],"namespace":"a.b.c.d.1"},'
            '"payload":[{"tuple":["\\"namespace\\":\\"y\\""]}]}')
    routed = spark.createDataFrame([("p", "a.b.c.d.1.0.0", None, body)], "protocol string, namespace string, salt string, msg_value string")
    route = {"route_id": 1, "source_namespace": "a.b.c.*", "target_topic": "t", "target_namespace": "n$1"}
    assert route_messages(routed, spark.createDataFrame([route])).first()["out_value"] == body.replace("a.b.c.d.1", "n$1")

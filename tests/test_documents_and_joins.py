"""Catalogue documents from JSON attributes, right joins to retained rows, and buffers that are never written again."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.plans import streams
from changeflow.streaming import sources
from changeflow.streaming.flows import FlowRunner
from changeflow.streaming.joins import JoinBuffer
from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_in_two_parts(spark, data_dir, start):
    """Process half of the topic, stop, and go on from the checkpoint with the rest and some copies."""
    work = tempfile.mkdtemp(prefix="parts-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    table = pq.read_table(os.path.join(data_dir, "envelope_messages.parquet"))
    half = table.num_rows // 2
    for number, part in enumerate((table.slice(0, half), table.slice(max(half - 50, 0)))):
        pq.write_table(part, os.path.join(inbox, f"part-{number}.parquet"))
        start(sources.message_file_stream(spark, inbox, "part-*.parquet", max_files_per_trigger=1), f"{work}/checkpoint", work)
    return work


TYPES = {"ums_id_": "bigint", "ums_ts_": "timestamp", "ums_op_": "string", "sku": "string", "title": "string",
         "price": "decimal", "attrs": "string"}


def documents(data_dir):
    newest, rejected = {}, 0
    for *_, values, reason, _version in brute.strict_tuples(data_dir, streams.PRODUCT_TABLE, "sku", TYPES):
        attrs = json.loads(values["attrs"]) if not reason and values["attrs"] and values["attrs"][0] == "{" else None
        if reason or values["attrs"] is not None and attrs is None:
            rejected += 1
        elif values["ums_op_"].lower() != "b" and values["ums_id_"] >= newest.get(values["sku"], (0,))[0]:
            doc = {"sku": values["sku"], "title": values["title"], "price": values["price"],
                   "attrs": attrs and {"color": attrs.get("color"), "size": attrs.get("size")}}
            newest[values["sku"]] = values["ums_id_"], doc, int(values["ums_op_"].lower() != "d")
    return newest, rejected


def test_documents_keep_declared_fields_after_a_restart(spark, data_dir):
    def start(stream, checkpoint, root):
        FlowRunner(spark, [streams.product_flow()], root).start(stream, checkpoint).awaitTermination()

    work = run_in_two_parts(spark, data_dir, start)
    runner = FlowRunner(spark, [streams.product_flow()], work)
    got = {r["sku"]: (r["ums_id_"], json.loads(r["doc"], parse_float=Decimal), r["ums_active_"]) for r in runner.state("product").collect()}
    want, rejected = documents(data_dir)
    assert got == want and len(want) > 0
    once = streams.product_documents_stream(spark, data_dir)
    assert once.columns == ["sku", "doc", "ums_id_", "ums_ts_", "ums_active_"] and once.count() == len(want)


def test_right_join_gives_every_retained_account(spark, data_dir):
    rows = streams.card_account_right_join_stream(spark, data_dir).collect()
    by_account = {}
    for r in rows:
        by_account.setdefault(r["account_id"], []).append(r)
    for found in by_account.values():
        assert len(found) == 1 or all(r["matched"] for r in found)
        assert all(r["matched"] == (r["card_ums_id"] is not None) for r in found)
    accounts = {r[0] for r in brute.account_state(data_dir) if r[-1] == 1}
    cards = set()
    card_types = {"ums_id_": "bigint", "ums_op_": "string", "card_id": "bigint", "account_id": "bigint"}
    for *_, values, reason, _version in brute.strict_tuples(data_dir, streams.CARD_TABLE, "card_id", card_types):
        if not reason and values["ums_op_"].lower() != "b":
            cards.add((values["account_id"], values["ums_id_"], values["card_id"]))
    assert rows and set(by_account) <= accounts
    matched = {(r["account_id"], r["card_ums_id"], r["card_id"]) for r in rows if r["matched"]}
    assert matched == {c for c in cards if c[0] in by_account}


def test_buffer_writes_each_row_once_and_expires_whole_days(spark):
    schema = T.DataType.fromDDL("k int, ums_ts_ timestamp")
    root, t0 = tempfile.mkdtemp(prefix="buffer-"), dt.datetime(2024, 3, 1, 6)
    files = []
    for batch in range(8):
        buffer = JoinBuffer(spark, root, schema, 2 * 86400)  # a new one each time, as after a restart
        rows = [(batch, t0 + dt.timedelta(days=batch)), (100 + batch, t0 + dt.timedelta(days=batch, hours=1))]
        buffer.add(spark.createDataFrame(rows, schema), batch)
        buffer.add(spark.createDataFrame(rows, schema), batch)  # a repeated batch
        files.append(sum(name.endswith(".parquet") for _, _, names in os.walk(root) for name in names))
        kept = sorted(r["k"] for r in buffer.read().collect())
        assert kept == sorted(k for b in range(max(batch - 2, 0), batch + 1) for k in (b, 100 + b))
    assert len({b - a for a, b in zip(files, files[1:])}) == 1
    assert len(buffer._state()[1]) <= 4
    assert buffer.read().select(F.min("k")).first()[0] == 5

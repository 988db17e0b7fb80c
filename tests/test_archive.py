"""The archive: files of bounded size in order of event time, an index that replays go by, and jobs that read it."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.model import MESSAGE_SCHEMA
from changeflow.plans import messages, replays, streams
from changeflow.sources import archive
from changeflow.streaming.positions import PositionRegister
from tests import brute
from tests.compare import diff, norm, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def py_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def replayed(data_dir):
    """Accepted tuples of all archived messages, and how many tuples were rejected."""
    out, rejected = [], 0
    for m, body, protocol, namespace, _ in brute.decoded(data_dir):
        tuples = brute.payload(body) if body is not None else None
        if protocol not in ("data_initial_data", "data_increment_data") or tuples is None:
            continue
        parts = (namespace or "").split(".")
        names, kinds = brute.fields(body)
        for pos, element in enumerate(tuples):
            cells = brute.tuple_cells(element) or []
            if len(cells) < len(names or []) or not all(brute.strict_ok(k, c) for k, c in zip(kinds or [], cells)):
                rejected += 1
                continue
            values = dict(zip(names or [], cells))
            out.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], pos, ".".join(parts[:4]) or None,
                        parts[4] if len(parts) > 4 else None, protocol, brute.strict_value("bigint", values.pop("ums_id_", None)),
                        brute.parse_dash(values.pop("ums_ts_", None)), values.pop("ums_op_", None), values))
    return out, rejected


def test_replay_binds_every_version(spark, data_dir):
    got = spark_rows(replays.archive_replay_with_versions(spark, data_dir))
    want = py_rows(replayed(data_dir)[0])
    assert got == want, diff(got, want)


def test_backfill_gives_each_lost_change_once_per_sink(spark, data_dir):
    ranges = defaultdict(list)
    for e in brute.rows(data_dir, "flow_errors"):
        lo = e["min_event_ts"] and brute.cut_ms(e["min_event_ts"])
        ranges[e["sink_namespace"]].append((lo or dt.datetime(1, 1, 2, tzinfo=brute.UTC), brute.cut_ms(e["max_event_ts"])))
    want = []
    for row in replayed(data_dir)[0]:
        for sink, spans in ranges.items():
            table = sink.split(".")[3].lower().removesuffix("_cur")
            if ((row[9] or "").lower() != "b" and row[8] and (row[4] or "").split(".")[3:] == [table]
                    and any(lo <= row[8] <= hi for lo, hi in spans)):
                want.append((sink, *row[:6], *row[7:]))
    got = spark_rows(replays.failed_range_backfill_job(spark, data_dir))
    assert want and got == py_rows(want), diff(got, py_rows(want))


def test_files_outside_failed_ranges_stay_closed(spark, sf001, monkeypatch):
    stored = replays.archive_messages(spark, sf001, tempfile.mkdtemp(prefix="lost-"))
    errors = spark.createDataFrame(
        [("mysql.dw05.mart.Account_cur.1.0.0", dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)),
         ("mysql.dw05.mart.Account_cur.1.0.0", dt.datetime(2024, 3, 10, 12), dt.datetime(2024, 3, 12))],
        "sink_namespace string, min_event_ts timestamp, max_event_ts timestamp")
    opened = []
    monkeypatch.setattr(stored, "open", lambda files: opened.append(files.collect()) or archive.Archive.open(stored, files))
    changes = replays.lost_changes(stored, replays.failed_ranges(errors)).collect()
    assert changes and all(dt.datetime(2024, 3, 10) <= c["ums_ts_"] <= dt.datetime(2024, 3, 12) for c in changes)
    assert {f["ns_table"] for f in opened[0]} == {"mysql.core01.bank.account"}
    assert all(f["min_ts"] <= dt.datetime(2024, 3, 12) and f["max_ts"] >= dt.datetime(2024, 3, 10) for f in opened[0])
    assert 0 < len(opened[0]) < stored.index().where("ns_table = 'mysql.core01.bank.account'").count()


def test_large_units_are_split_in_order_of_event_time(spark, sf001):
    limit = 40_000
    stored = archive.Archive(spark, tempfile.mkdtemp(prefix="split-"), file_bytes=limit)
    rows = archive.archive_rows(messages.messages(spark, sf001)).where("ns_table = 'mysql.core01.bank.account_txn'")
    rows = rows.withColumn("arrival_date", F.lit(dt.date(2024, 3, 1))).where(f"length(msg_value) < {limit // 4}").persist()
    stored.append(rows.where("msg_offset % 3 > 0"), 0)
    stored.append(rows.where("msg_offset % 3 > 0"), 0)  # a repeated run
    stored.append(rows.where("msg_offset % 3 = 0"), 1)
    stored.compact(1)
    files, units = defaultdict(list), defaultdict(list)
    for r in stored.open(stored.index()).withColumn("file", F.input_file_name()).collect():
        files[tuple(r[c] for c in archive.UNIT), r["file"]].append(r)
    assert sum(map(len, files.values())) == rows.count() and len(files) == stored.index().count()
    for (unit, _), found in files.items():
        starts = [r["min_ts"] for r in found if r["min_ts"]]
        units[unit].append((min(starts), max(starts), sum(len(r["msg_value"].encode()) for r in found)))
    assert max(map(len, units.values())) > 5
    for spans in units.values():
        spans.sort()
        assert all(size <= limit for *_, size in spans) and sum(size < limit // 2 for *_, size in spans) <= 1
        assert all(left[1] <= right[0] for left, right in zip(spans, spans[1:]))


def test_compaction_keeps_every_message(spark, data_dir):
    index = spark_rows(replays.archive_compaction_job(spark, data_dir).groupBy(*archive.UNIT).agg(
        {"messages": "sum", "min_ts": "min", "max_ts": "max"}).select(*archive.UNIT, "sum(messages)", "min(min_ts)", "max(max_ts)"))
    want = py_rows(brute.manifest(data_dir))
    assert index == want, diff(index, want)


def test_copies_are_known_after_any_time_and_a_restart(spark):
    root = tempfile.mkdtemp(prefix="positions-")

    def batch(*offsets, topic="t"):
        return spark.createDataFrame([(topic, 0, o, None, None, dt.datetime(2024, 3, 1)) for o in offsets], MESSAGE_SCHEMA)

    def unseen(df, batch_id):
        # A new register each time, as after a restart.
        register = PositionRegister(spark, root, compact_every=2)
        out = register.unseen(df, batch_id)
        found = sorted(r["msg_offset"] for r in out.collect())
        register.add(out, batch_id)
        return found

    assert unseen(batch(1, 2, 3, 7, 999_999, 1_000_000), 0) == [1, 2, 3, 7, 999_999, 1_000_000]
    assert unseen(batch(3, 4, 7, 8), 1) == [4, 8]
    assert unseen(batch(3, 4, 7, 8), 1) == [4, 8]  # the same batch again
    assert unseen(batch(*range(10)), 2) == [0, 5, 6, 9]
    assert unseen(batch(5, topic="other"), 3) == [5]
    ranges = PositionRegister(spark, root).ranges(4).collect()
    assert sorted((r["msg_topic"], r["first_offset"], r["last_offset"]) for r in ranges) == [
        ("other", 5, 5), ("t", 0, 9), ("t", 999_999, 999_999), ("t", 1_000_000, 1_000_000)]
    assert len(os.listdir(os.path.join(root, "base", "group=000000"))) == 2


KEYS = {"account_txn": ["txn_id"], "account": ["account_id"], "card": ["card_id"], "contact": ["key1", "key2"], "ticket": ["ticket_id"],
        "order_header": ["order_id"], "order_line": ["order_id", "line_no"], "product": ["sku"], "device_reading": ["device_id", "reading_at"],
        "device": ["device_id"], "campaign": ["campaign_id"], "fx_rate": ["pair"]}


def newest(rows, key_of):
    """The newest row per key; rows as given by ``replayed``."""
    best = {}
    for r in rows:
        key, order = key_of(r), (r[7], r[8] or dt.datetime.min.replace(tzinfo=brute.UTC), *r[:4])
        if key and None not in key and r[7] is not None and (r[9] or "").lower() != "b" and (key not in best or order > best[key][0]):
            best[key] = order, r
    return {key: r for key, (_, r) in best.items()}


def test_mirror_holds_the_current_rows_of_all_tables(spark, data_dir):
    def key(r):
        fields = KEYS.get((r[4] or "...").split(".")[3])
        return fields and (r[4], *[int(v) if (v := r[10].get(f)) and v.lstrip("-").isdigit() and f not in ("sku", "pair", "key1", "key2") else v for f in fields])

    want = py_rows((r[4], *r[:4], r[7], r[8], r[10]) for r in newest(replayed(data_dir)[0], key).values() if (r[9] or "").lower() != "d")
    got = spark_rows(replays.database_mirror_job(spark, data_dir))
    assert got == want, diff(got, want)


def test_readings_are_placed_where_the_device_stood(spark, data_dir):
    rows = replayed(data_dir)[0]
    readings = newest([r for r in rows if r[4] == replays.READING_TABLE],
                      lambda r: (int(r[10]["device_id"] or 0) or None, brute.parse_dash(r[10]["reading_at"])))
    moves = defaultdict(list)
    for r in rows:
        if r[4] == replays.DEVICE_TABLE and r[7] is not None and (r[9] or "").lower() != "b" and r[10].get("device_id"):
            moves[int(r[10]["device_id"])].append(r)
    days = defaultdict(list)
    for (device, at), r in readings.items():
        if (r[9] or "").lower() != "d":
            stood = newest([m for m in moves[device] if m[8] and m[8] <= at], lambda _: (1,)).get((1,))
            site = stood[10].get("site") if stood and (stood[9] or "").lower() != "d" else None
            days[at.date(), site].append((device, *[float(v) if (v := r[10].get(f)) else None for f in ("temp", "humidity")]))

    def mean(values):
        return sum(values) / len(values) if values else None

    got = {(r["day"], r["site"]): tuple(r)[2:] for r in replays.site_telemetry_job(spark, data_dir).collect()}
    assert got.keys() == days.keys()
    for place, found in days.items():
        temps, humid = ([f[i] for f in found if f[i] is not None] for i in (1, 2))
        want = len(found), len({f[0] for f in found}), mean(temps), max(temps, default=None), mean(humid)
        # Sums of doubles depend on their order.
        assert [x is not None and pytest.approx(x) for x in got[place]] == [x is not None and x for x in want]


def test_user_messages_are_copied_byte_for_byte(spark, data_dir):
    want = []
    for m in brute.distinct_positions(brute.rows(data_dir, "custom_messages")):
        main, dots, salt = (m["msg_key"] or "").partition("...")
        protocol, _, namespace = main.lower().partition(".")
        for route, source, topic, target in streams.USER_ROUTES:
            if ".".join(namespace.split(".")[:4]) == source:
                want.append((m["msg_topic"], m["msg_partition"], m["msg_offset"], route, topic, f"{protocol}.{target}{dots}{salt}", m["msg_value"]))
    got = spark_rows(streams.custom_json_route_stream(spark, data_dir))
    assert want and got == py_rows(want), diff(got, py_rows(want))


def test_order_lines_are_totalled_beside_their_header(spark, data_dir):
    kinds = {"ums_id_": "bigint", "ums_ts_": "timestamp", "order_id": "bigint", "line_no": "bigint", "qty": "bigint", "price": "decimal"}

    def current(table, keys):
        best = {}
        for m, body, protocol, namespace, _ in brute.decoded(data_dir):
            if (protocol in ("data_initial_data", "data_increment_data") and namespace and body is not None
                    and namespace.split(".")[:4] == ["postgresql", "shop03", "shop", table]):
                names, _types = brute.fields(body)
                for element in brute.payload(body) or []:
                    cells = dict(zip(names or [], brute.tuple_cells(element) or []))
                    row = {c: brute.lenient_value(kinds.get(c, "string"), v) for c, v in cells.items()}
                    key, op = tuple(row.get(k) for k in keys), (row.get("ums_op_") or "").lower()
                    order = row.get("ums_id_"), row.get("ums_ts_") or dt.datetime.min.replace(tzinfo=brute.UTC)
                    if op != "b" and None not in (*key, order[0]) and (key not in best or order > best[key][0]):
                        best[key] = order, op, row
        return {key: row for key, (_, op, row) in best.items() if op != "d"}

    headers, lines = current("order_header", ["order_id"]), defaultdict(list)
    for (order, _), row in current("order_line", ["order_id", "line_no"]).items():
        lines[order].append(row)
    got = {r["order_id"]: tuple(r)[1:] for r in replays.order_line_totals_job(spark, data_dir).collect()}
    assert got.keys() == lines.keys() | {key for key, in headers}
    for order, (has_header, header_total, count, line_total) in got.items():
        known = [r["qty"] * r["price"] for r in lines[order] if r.get("qty") is not None and r.get("price") is not None]
        assert has_header == ((order,) in headers) and count == len(lines[order])
        assert line_total == (sum(known).quantize(Decimal("0.0001"), ROUND_HALF_UP) if known else None)
        text = headers[order,].get("total") if has_header else None
        assert header_total == (float(text) if text else None)

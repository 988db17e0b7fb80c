"""Topic jobs equal plain-Python versions written row by row from their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from changeflow.plans import messages, streams, users
from tests import brute
from tests.compare import diff, norm, spark_rows


def py_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


CASES = {
    "classify_messages": (messages.classify_messages, brute.classify),
    "decode_envelopes": (messages.decode_envelopes, brute.decode),
    "cast_rejects_by_reason": (messages.cast_rejects_by_reason, brute.reject_counts),
    "quarantine_redrive_job": (streams.quarantine_redrive_job, brute.redriven_accounts),
    "cast_txn_lenient": (messages.cast_txn_lenient, brute.lenient_txns),
    "namespace_batch_stats": (messages.namespace_batch_stats, brute.namespace_stats),
    "heartbeat_progress": (messages.heartbeat_progress, brute.heartbeats),
    "archive_manifest": (messages.archive_manifest, brute.manifest),
    "normalize_datetime_cells": (messages.normalize_datetime_cells, brute.datetime_cells),
    "match_namespace_globs": (messages.match_namespace_globs,
                              lambda d: brute.namespace_globs(d, messages.NAMESPACE_GLOBS)),
    "explode_phone_array": (users.explode_phone_array, brute.phones),
    "contacts_nested_filter": (users.contacts_nested_filter, brute.contacts_filter),
    "custom_event_time": (users.custom_event_time, brute.event_times),
    "infer_json_mapping": (users.infer_json_mapping, brute.inferred_mapping),
}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_topic_job_matches_rules(spark, data_dir, name):
    job, reference = CASES[name]
    got = spark_rows(job(spark, data_dir))
    want = py_rows(reference(data_dir))
    assert got == want, f"{name} differs from its row-by-row version\n{diff(got, want)}"


def test_account_stream_merge_matches_rules(spark, data_dir):
    got = spark_rows(streams.account_envelope_stream_merge(spark, data_dir))
    want = py_rows(brute.account_state(data_dir))
    assert got == want, diff(got, want)


def test_user_stream_merge_matches_rules(spark, data_dir):
    got = spark_rows(streams.custom_json_stream_merge(spark, data_dir))
    want = py_rows(brute.user_state(data_dir))
    assert got == want, diff(got, want)


def test_routes_match_rules(spark, sf001):
    out = streams.namespace_route_stream(spark, sf001)
    got = spark_rows(out.select("msg_topic", "msg_partition", "msg_offset", "route_id", "out_topic", "out_key"))
    want = py_rows(brute.routes(sf001))
    assert got == want, diff(got, want)


def test_archive_replay_snapshot_matches_rules(spark, sf001):
    from changeflow.plans import messages as msgs

    start = brute.parse_dash("2024-03-01 00:00:00", millis=False)
    end = brute.parse_dash("2024-03-15 23:59:59.999", millis=False)
    got = spark_rows(msgs.archive_replay_snapshot_job(spark, sf001))
    want = py_rows(brute.replay_snapshot(sf001, start, end))
    assert got == want, diff(got, want)


def test_txn_daily_totals_match_rules(spark, sf001):
    got = spark_rows(messages.txn_daily_currency_totals(spark, sf001))
    want = py_rows(brute.txn_totals(sf001))
    assert got == want, diff(got, want)


def test_late_event_report_matches_rules(spark, data_dir):
    got = spark_rows(messages.late_event_report(spark, data_dir))
    want = py_rows(brute.late_events(data_dir))
    assert got == want, diff(got, want)


def test_discover_schemas_matches_rules(spark, data_dir):
    got = spark_rows(messages.discover_schemas(spark, data_dir))
    want = py_rows(brute.schemas(data_dir))
    assert got == want, diff(got, want)


def test_live_users_by_province_matches_rules(spark, data_dir):
    got = spark_rows(users.live_users_by_province(spark, data_dir))
    want = py_rows(brute.users_by_province(data_dir))
    assert got == want, diff(got, want)


def test_contacts_append_stream_matches_rules(spark, data_dir):
    got = spark_rows(streams.custom_json_contacts_append(spark, data_dir))
    want = py_rows(brute.contact_appends(data_dir))
    assert got == want, diff(got, want)


def test_archive_stream_matches_rules(spark, data_dir):
    got = spark_rows(streams.envelope_archive_stream(spark, data_dir))
    want = py_rows(brute.archived(data_dir))
    assert got == want, diff(got, want)


def test_txn_replay_with_account_lookup_matches_rules(spark, sf001):
    start = brute.parse_dash("2024-03-08 00:00:00", millis=False)
    end = brute.parse_dash("2024-03-14 23:59:59.999", millis=False)
    got = spark_rows(messages.txn_replay_with_account_lookup(spark, sf001))
    want = py_rows(brute.txn_replay(sf001, start, end))
    assert got == want, diff(got, want)


def test_backfill_messages_hold_the_snapshot_once(spark, sf001):
    from pyspark.sql import functions as F

    from changeflow.plans import accounts, shaping
    from changeflow.sources import envelope

    packed = shaping.snapshot_backfill_envelopes(spark, sf001)
    assert packed.where("tuple_count < 1 OR tuple_count > 50").count() == 0
    raw = packed.select(F.lit("t").alias("msg_topic"), F.lit(0).alias("msg_partition"),
                        F.monotonically_increasing_id().alias("msg_offset"), "msg_key", "msg_value",
                        F.current_timestamp().alias("msg_ts"))
    columns = {"account_id": "bigint", "ums_id_": "bigint", "balance": "decimal(18,2)", "opened_on": "date"}
    back = envelope.strict_changes(raw, "mysql.dw05.mart.account_cur", columns, "account_id")
    assert back.where("reason IS NOT NULL").count() == 0
    snap = accounts.live_snapshot(spark, sf001).select(*columns)
    assert spark_rows(back.select(*columns)) == spark_rows(snap)


def test_envelope_quality_report_matches_rules(spark, data_dir):
    got = spark_rows(messages.envelope_quality_report(spark, data_dir))
    want = py_rows(brute.quality(data_dir))
    assert got == want, diff(got, want)


def test_schema_history_report_matches_rules(spark, data_dir):
    got = spark_rows(messages.schema_history_report(spark, data_dir))
    want = py_rows(brute.schema_history(data_dir))
    assert got == want, diff(got, want)


def _balance_as_float(value):
    """Decimal balances are JSON numbers; compare them as floats."""
    if isinstance(value, dict):
        return {k: (float(v) if k == "balance" and v is not None else _balance_as_float(v)) for k, v in value.items()}
    return value


def _json_rows(df, json_col):
    import json as _json

    idx = df.columns.index(json_col)
    out = []
    for r in df.collect():
        values = list(r)
        values[idx] = _json.dumps(_balance_as_float(_json.loads(values[idx])), sort_keys=True)
        out.append(tuple(values))
    return py_rows(out)


def test_nested_documents_match_rules(spark, sf001):
    from changeflow.plans import shaping

    got = _json_rows(shaping.nest_account_documents(spark, sf001), "doc")
    assert got == py_rows(brute.nested_documents(sf001))


def test_flat_json_matches_rules(spark, sf001):
    from changeflow.plans import shaping

    got = _json_rows(shaping.encode_flat_json(spark, sf001), "value")
    want = py_rows(brute.flat_json(sf001))
    assert got == want, diff(got, want, 2)


def test_search_actions_match_rules(spark, sf001):
    from changeflow.plans import shaping

    got = _json_rows(shaping.search_index_documents(spark, sf001), "source")
    want = py_rows(brute.search_actions(sf001))
    assert got == want, diff(got, want, 2)


def test_hashes_and_row_keys_match_rules(spark, data_dir):
    from changeflow.plans import shaping

    assert spark_rows(shaping.owner_name_hash(spark, data_dir)) == py_rows(brute.owner_hashes(data_dir))
    assert spark_rows(shaping.row_keys(spark, data_dir)) == py_rows(brute.row_keys(data_dir))


def test_fanout_statistics_match_rules(spark, sf001):
    got = spark_rows(streams.multi_flow_fanout(spark, sf001))
    want = py_rows(brute.fanout_stats(sf001))
    assert got == want, diff(got, want)


def test_failing_flow_is_recorded_with_its_range(spark, sf001):
    errors = streams.flow_error_capture(spark, sf001).collect()
    assert [(r["flow"], r["batch_id"]) for r in errors] == [("account_closing", 0)]
    times = []
    count = 0
    for m, body, protocol, namespace, _ in brute.decoded(sf001):
        if body is None or protocol not in ("data_initial_data", "data_increment_data"):
            continue
        if namespace is None or ".".join(namespace.split(".")[:4]) != "mysql.core01.bank.account":
            continue
        names, _ = brute.fields(body)
        for element in brute.payload(body) or []:
            count += 1
            cells = brute.tuple_cells(element) or []
            mapping = {names[i]: cells[i] for i in range(min(len(names or []), len(cells)))}
            ts = brute.lenient_value("timestamp", mapping.get("ums_ts_"))
            if ts is not None:
                times.append(ts)
    row = errors[0]
    assert row["rows"] == count and "closed_on" in row["error"]
    assert norm(row["min_ts"]) == norm(min(times)) and norm(row["max_ts"]) == norm(max(times))


def _accepted_accounts(data_dir):
    rows = []
    for _m, _pos, values, reason, _v in brute.strict_tuples(data_dir, "mysql.core01.bank.account", "account_id",
                                                            brute.ACCOUNT_TYPES):
        if reason is None and (values["ums_op_"] or "").lower() != "b":
            rows.append(values)
    return rows


def test_buffered_stream_keeps_rows_within_retention(spark, sf001):
    got = spark_rows(streams.stream_buffer_retention(spark, sf001))
    want = py_rows(tuple(v[c] for c in brute.ACCOUNT_TYPES) for v in _accepted_accounts(sf001))
    assert got == want, diff(got, want)


def test_stream_join_emits_matched_transactions(spark, sf001):
    best = {}
    for v in _accepted_accounts(sf001):
        brute._latest(best, v["account_id"], v, lambda x: (x["ums_id_"], x["ums_ts_"]))
    live = {k: v for k, v in best.items() if (v["ums_op_"] or "").lower() != "d"}
    names = list(brute.TXN_TYPES)
    want = []
    for row in brute.lenient_txns(sf001):
        t = dict(zip(names, row[4:]))
        if (t["ums_op_"] or "").lower() == "b" or t["ums_ts_"] is None:
            continue
        acct = live.get(t["account_id"])
        if acct is not None:
            want.append((*row[:4], t["txn_id"], t["account_id"], t["amount"], t["ums_ts_"],
                         acct["owner_name"], acct["branch_code"], acct["status"]))
    got = spark_rows(streams.txn_account_stream_join(spark, sf001))
    assert got == py_rows(want), diff(got, py_rows(want))


def test_multi_stream_lookup_counts_active_cards(spark, sf001):
    accounts = {}
    for v in _accepted_accounts(sf001):
        brute._latest(accounts, v["account_id"], v, lambda x: (x["ums_id_"], x["ums_ts_"]))
    live = {k: v for k, v in accounts.items() if (v["ums_op_"] or "").lower() != "d"}
    cards = {}
    for _m, _pos, values, reason, _v in brute.strict_tuples(sf001, "mysql.core01.bank.card", "card_id",
                                                            brute.CARD_TYPES):
        if reason is None and (values["ums_op_"] or "").lower() != "b":
            brute._latest(cards, values["card_id"], values, lambda x: (x["ums_id_"], x["ums_ts_"]))
    active = {}
    for c in cards.values():
        if (c["ums_op_"] or "").lower() != "d" and c["active"] == "true" and c["account_id"] is not None:
            active[c["account_id"]] = active.get(c["account_id"], 0) + 1
    names = list(brute.TXN_TYPES)
    want = []
    for row in brute.lenient_txns(sf001):
        t = dict(zip(names, row[4:]))
        if (t["ums_op_"] or "").lower() == "b" or t["ums_ts_"] is None or t["account_id"] not in live:
            continue
        a = live[t["account_id"]]
        status = None if a["status"] is None else f"{a['status']}/{active.get(t['account_id'], 0)} cards"
        want.append((*row[:4], t["txn_id"], t["account_id"], t["amount"], t["ums_ts_"], a["owner_name"],
                     a["branch_code"], status))
    got = spark_rows(streams.multi_stream_sql_lookup(spark, sf001))
    assert got == py_rows(want), diff(got, py_rows(want))


def test_hold_and_retry_splits_matched_and_held(spark, sf001):
    owners = {(o["owner_id"], o["owner_name"]): o["tier"] for o in brute.rows(sf001, "account_owners")}
    want = []
    for c in brute.rows(sf001, "account_changes"):
        if c["ums_op_"].lower() == "b":
            continue
        key = (c["owner_id"], c["owner_name"])
        found = c["owner_id"] is not None and c["owner_name"] is not None and key in owners
        want.append((c["ums_id_"], c["ums_ts_"], c["ums_op_"], c["ums_uid_"], c["account_id"], c["owner_id"],
                     c["owner_name"], owners[key] if found else None, "emitted" if found else "held"))
    got = spark_rows(streams.hold_and_retry_timeout(spark, sf001))
    assert got == py_rows(want), diff(got, py_rows(want))


def test_extension_jobs_match_rules(spark, sf001):
    from changeflow.plans import extensions

    changes = [c for c in brute.rows(sf001, "account_changes") if c["ums_op_"].lower() != "b"]
    sink = {}
    for c in changes:
        n, ts = sink.get((c["status"], c["ums_op_"].lower()), (0, None))
        sink[(c["status"], c["ums_op_"].lower())] = (n + 1, c["ums_ts_"] if ts is None else max(ts, c["ums_ts_"]))
    want_sink = py_rows((0, s, o, n, t) for (s, o), (n, t) in sink.items())
    assert spark_rows(extensions.custom_sink(spark, sf001)) == want_sink

    def days(c):
        if c["opened_on"] is None:
            return None
        return (c["ums_ts_"].astimezone(brute.UTC).date() - c["opened_on"]).days

    want_steps = py_rows((c["ums_ts_"], c["ums_id_"], c["ums_op_"], c["account_id"], c["status"], days(c))
                         for c in changes)
    assert spark_rows(extensions.custom_transform_step(spark, sf001)) == want_steps

    def band(b):
        if b is None:
            return None
        for bound, name in extensions.BALANCE_BANDS:
            if b < bound:
                return name
        return "huge"

    want_band = py_rows((c["ums_id_"], c["ums_ts_"], c["ums_op_"], c["account_id"], c["balance"], band(c["balance"]))
                        for c in changes)
    got_band = spark_rows(extensions.registered_function_step(spark, sf001).select(
        "ums_id_", "ums_ts_", "ums_op_", "account_id", "balance", "band"))
    assert got_band == want_band

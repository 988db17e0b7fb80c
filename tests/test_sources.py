"""Decoding of envelope and custom JSON messages built by the tests.

The messages below are made up for the tests; they imitate change-topic
records, including broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeflow.functions import times
from changeflow.functions.hashing import string_hash_values
from changeflow.model import MESSAGE_SCHEMA
from changeflow.operators import routing
from changeflow.sinks import shaping
from changeflow.sources import custom_json as cj
from changeflow.sources import envelope

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FIELDS = [("ums_id_", "long"), ("ums_ts_", "datetime"), ("ums_op_", "string"), ("id", "long"), ("amt", "decimal")]


def body(namespace, tuples, fields=FIELDS, protocol="data_increment_data"):
    return json.dumps({
        "protocol": {"type": protocol},
        "schema": {"namespace": namespace, "fields": [{"name": n, "type": t, "nullable": True} for n, t in fields]},
        "payload": [{"tuple": t} for t in tuples],
    })


def msgs(spark, rows):
    return spark.createDataFrame(
        [("t", 0, i, key, value, T0) for i, (key, value) in enumerate(rows)], MESSAGE_SCHEMA
    )


NS = "mysql.db1.bank.acct.1.0.0"
COLUMNS = {"ums_id_": "bigint", "ums_ts_": "timestamp", "ums_op_": "string", "id": "bigint", "amt": "decimal(38,18)"}


def test_classify_uses_key_then_body(spark):
    rows = [
        (f"data_increment_data.{NS}...salt9", body("other.x.y.z.1.0.0", [])),
        (None, body(NS.upper(), [], protocol="DATA_INCREMENT_HEARTBEAT".lower())),
        ("", '{"protocol": {"type": "data_increment_data"}, "schema": {"namespa'),
        ("weird_protocol.a.b.c.d.e.f.g", body(NS, [])),
        ("data_increment_data.a.b.c", body(NS, [])),
    ]
    out = {r["msg_offset"]: (r["protocol"], r["namespace"], r["kind"])
           for r in envelope.classify_messages(msgs(spark, rows)).collect()}
    assert out[0] == ("data_increment_data", NS, "data")
    assert out[1] == ("data_increment_heartbeat", NS, "control")
    assert out[2] == (None, None, "invalid")
    assert out[3][2] == "invalid"
    assert out[4] == ("data_increment_data", "a.b.c", "invalid")


def test_strict_typing_reasons(spark):
    tuples = [
        ["1", "2024-03-01 10:00:00.123456", "i", "5", "12.50"],
        ["2", "2024-03-01 10:00:00", "u", " 42", "1"],
        ["3", "2024-03-01 10:00:00", "u", "7", "1e3"],
        ["4", "2024-03-01 10:00:00", "u", None, "2"],
        ["5", "2024-03-01 10:00:00", "u"],
        ["6", "2024-03-01 10:00:00", "u", "8", "_NULL_"],
        ["7", "2024-03-01 10:00:00", "u", "99999999999999999999999", "1"],
    ]
    df = msgs(spark, [(f"data_increment_data.{NS}", body(NS, tuples))])
    typed = envelope.strict_changes(df, "mysql.db1.bank.acct", COLUMNS, "id").collect()
    reasons = {r["ums_id_"] if r["ums_id_"] is not None else int(r["tuple"][0]): r["reason"] for r in typed}
    assert reasons == {1: None, 2: "bad_cell", 3: "bad_cell", 4: "null_key", 5: "short_tuple", 6: "bad_cell", 7: "bad_cell"}
    good = [r for r in typed if r["reason"] is None][0]
    assert good["ums_ts_"] == dt.datetime(2024, 3, 1, 10, 0, 0, 123000)
    assert str(good["amt"].normalize()) == "12.5"


def test_fields_bind_by_name_in_each_message(spark):
    swapped = [FIELDS[3], FIELDS[0], FIELDS[1], FIELDS[2], FIELDS[4]]
    rows = [
        (None, body(NS, [["1", "2024-03-01 00:00:00", "i", "10", "1"]])),
        (None, body(NS, [["20", "2", "2024-03-01 00:00:00", "u", "2"]], fields=swapped)),
    ]
    typed = envelope.strict_changes(msgs(spark, rows), "mysql.db1.bank.acct", COLUMNS, "id").collect()
    assert sorted((r["ums_id_"], r["id"]) for r in typed) == [(1, 10), (2, 20)]


def test_lenient_typing_keeps_rows(spark):
    tuples = [["1", " 2024-03-01 10:00:00 ", "u", " +42 ", "_NULL_"], ["x", None, "u", "4x2", " 3.50 "]]
    tup = envelope.data_tuples(msgs(spark, [(None, body(NS, tuples))]), "mysql.db1.bank.acct")
    out = sorted(envelope.bind_lenient(tup, COLUMNS).select("ums_id_", "ums_ts_", "id", "amt").collect(),
                 key=lambda r: r["ums_id_"] or 0)
    assert out[0]["id"] is None and out[0]["amt"] == pytest.approx(3.5)
    assert out[1]["id"] == 42 and out[1]["amt"] is None and out[1]["ums_ts_"] == dt.datetime(2024, 3, 1, 10)


def test_lenient_decimals_are_never_rounded(spark):
    tuples = [["1", None, "u", "1", "0.1234567890123456789"], ["2", None, "u", "1", "0.123456789012345678"]]
    tup = envelope.data_tuples(msgs(spark, [(None, body(NS, tuples))]), "mysql.db1.bank.acct")
    out = {r["ums_id_"]: r["amt"] for r in envelope.bind_lenient(tup, COLUMNS | {"amt": "decimal(38,18)"}).collect()}
    assert out[1] is None and str(out[2]) == "0.123456789012345678"


def test_cells_follow_their_declared_types(spark):
    cells = [("double", " 1e3 ", True), ("double", "1e999", False), ("double", "NaN", False), ("binary", "YQ==", True),
             ("binary", "YQ", False), ("binary", "Y Q==", False), ("int", "2147483648", False), ("long", "2147483648", True)]
    df = spark.createDataFrame(cells, "kind string, cell string, ok boolean")
    assert df.where(envelope.strict_cell_ok(F.col("kind"), F.col("cell")) != F.col("ok")).collect() == []


def test_envelope_encoding_round_trips(spark):
    rows = spark.createDataFrame(
        [(i, T0 + dt.timedelta(milliseconds=i), "i", i * 10, None if i % 7 == 0 else f"n{i}") for i in range(1, 124)],
        "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, id bigint, name string",
    )
    packed = shaping.encode_envelopes(rows, NS, "data_increment_data", batch_size=50, buckets=3)
    counts = [r["tuple_count"] for r in packed.collect()]
    assert sum(counts) == 123 and max(counts) <= 50
    raw = packed.select(F.lit("t").alias("msg_topic"), F.lit(0).alias("msg_partition"),
                        F.monotonically_increasing_id().alias("msg_offset"), "msg_key",
                        F.col("msg_value"), F.lit(T0).cast("timestamp").alias("msg_ts"))
    back = envelope.strict_changes(raw, "mysql.db1.bank.acct",
                                   {"ums_id_": "bigint", "ums_ts_": "timestamp", "id": "bigint", "name": "string"}, "id")
    got = sorted((r["ums_id_"], r["ums_ts_"], r["id"], r["name"]) for r in back.collect())
    want = sorted((r["ums_id_"], r["ums_ts_"].replace(tzinfo=None), r["id"], r["name"]) for r in rows.collect())
    assert got == want


def test_hash_matches_jvm_string_hash():
    vectors = {"": 377927480, "a": -1454233464, "ab": -1952917201, "abc": -112296174, "12345": 198656071,
               "北京": 984545833}
    got = string_hash_values(pd.Series(list(vectors) + [None]))
    assert [int(x) for x in got[:-1]] == list(vectors.values())
    assert pd.isna(got.iloc[-1])


def test_time_shapes(spark):
    cases = [
        ("20240301101112123", dt.datetime(2024, 3, 1, 10, 11, 12, 123000)),
        ("1709287872", dt.datetime(2024, 3, 1, 10, 11, 12)),
        ("1709287872123", dt.datetime(2024, 3, 1, 10, 11, 12, 123000)),
        ("1709287872123456", dt.datetime(2024, 3, 1, 10, 11, 12, 123000)),
        ("2024-03-01 10:11:12.9999", dt.datetime(2024, 3, 1, 10, 11, 12, 999000)),
        ("2024/03/01 10:11:12", dt.datetime(2024, 3, 1, 10, 11, 12)),
        ("2024-13-01 10:11:12", None),
        ("yesterday", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(times.parse_event_time(F.col("t"))).collect()]
    assert got == [want for _, want in cases]


def test_globs_span_dots():
    assert routing.glob_regex("a.*.c") == r"^a\..*\.c$"


def test_routing_rewrites_key_and_namespace_only(spark):
    raw = body(NS, [["1", "2024-03-01 00:00:00", "i", "1", "1"]])
    df = envelope.with_routing(msgs(spark, [(f"data_increment_data.{NS}...s1", raw)])).drop("body")
    routes = [{"route_id": 1, "source_namespace": "mysql.db1.bank.*", "target_topic": "out",
               "target_namespace": "dc.db1r.bank.acct.*.*.*"},
              {"route_id": 2, "source_namespace": "mysql.db1.bank.other", "target_topic": "no",
               "target_namespace": "x.y.z.w.1.0.0"}]
    out = routing.route_messages(df, spark.createDataFrame(routes)).collect()
    assert len(out) == 1
    assert out[0]["out_key"] == "data_increment_data.dc.db1r.bank.acct.*.*.*...s1"
    rewritten, original = json.loads(out[0]["out_value"]), json.loads(raw)
    original["schema"]["namespace"] = "dc.db1r.bank.acct.*.*.*"
    assert rewritten == original


def test_any_number_of_routes(spark):
    names = ["a.b.c.d", "a.b.cc.d", "a.x.c.d", ".b.c.d"]
    globs = ["*", "a.*", "a.b*", "a.b.c.d", "A.*.D", "a.b.c", "*.c.*", "a.b.c.*", "a+b.c.d", ".*"]
    routed = spark.createDataFrame([("p", f"{n}.1.0.0", None, "{}") for n in names],
                                   "protocol string, namespace string, salt string, msg_value string")
    routes = spark.range(20_000).selectExpr(
        "id AS route_id", f"coalesce(get(array({', '.join(map(repr, globs))}), int(id)), 'z.y.x.' || id) AS source_namespace",
        "'t' AS target_topic", "'n' AS target_namespace")
    found = routing.route_messages(routed, routes).select("namespace", "route_id").collect()
    assert sorted(map(tuple, found)) == sorted(
        (f"{n}.1.0.0", i) for n in names for i, g in enumerate(globs) if re.match(routing.glob_regex(g), n))


USER = {"id": 1, "name": "N", "phone": ["p1", None], "message": "2024-03-01 00:00:00|INFO",
        "address": {"province": "P", "city": None}, "time": "2024/03/01 00:00:01", "op": "UPD", "seq": 5}


def test_custom_json_mapping_and_drops(spark):
    variants = [
        USER,
        {**USER, "id": 2, "message": "no separator"},
        {k: v for k, v in USER.items() if k != "address"} | {"id": 3},
        {**USER, "id": 4, "op": "TRUNC"},
        {k: v for k, v in USER.items() if k != "message"} | {"id": 5},
    ]
    rows = [(None, json.dumps(v)) for v in variants] + [(None, '{"id": 6, "name":')]
    mapping = cj.JsonMapping(
        columns={"user_id": ("$.id", "bigint"), "city": ("$.address.city", "string")},
        required=["$.address"], tuple_field=cj.TupleField("$.message", "|", ["log_time", "log_level"]),
        id="$.seq", ts="$.time", op="$.op", op_map="i:INS,u:UPD,d:DEL",
    )
    out = {r["msg_offset"]: r for r in cj.flatten_json(msgs(spark, rows), mapping).collect()}
    assert out[0]["reason"] is None and out[0]["log_level"] == "INFO" and out[0]["ums_op_"] == "u"
    assert out[1]["reason"] == "bad_tuple"
    assert out[2]["reason"] == "missing:$.address"
    assert out[3]["reason"] == "unmapped_op"
    assert out[4]["reason"] is None and out[4]["log_time"] is None
    assert out[5]["reason"] == "unreadable"


def test_primitive_array_explosion(spark):
    df = spark.createDataFrame([(["a", None],), ([],), (None,)], "arr array<string>")
    out = cj.explode_primitive_array(df.withColumn("k", F.monotonically_increasing_id()), F.col("arr"), "pos", "v")
    got = sorted((r["pos"] if r["pos"] is not None else -1, r["v"]) for r in out.collect())
    assert got == [(-1, None), (0, "a"), (1, None)]


def test_mapped_arrays_keep_messages_to_drop(spark):
    bodies = [{"phone": ["p", None], "contacts": [{"name": "c", "phone": ["1"]}, {"name": "d"}], "op": "INS"},
              {"phone": [], "contacts": [], "op": "INS"}, {"op": "INS"}, {"phone": ["q"], "contacts": [{"name": "e"}], "op": "X"}]
    made = msgs(spark, [(None, json.dumps(b)) for b in bodies])  # made up for the test

    def rows(array, *columns):
        mapping = cj.JsonMapping({}, array_field=array, op="$.op", op_map="i:INS")
        return sorted((r[0], r[1] is None, *map(str, r[2:])) for r in
                      cj.flatten_json(made, mapping).select("msg_offset", "reason", *columns).collect())

    assert rows(cj.ArrayField("$.phone", "pos", "number"), "pos", "number") == [
        (0, True, "0", "p"), (0, True, "1", "None"), (2, True, "None", "None"), (3, False, "None", "None")]
    contact = cj.ArrayField("$.contacts", "pos", {"who": ("name", "string"), "numbers": ("phone", "array<string>")})
    assert rows(contact, "who", "numbers") == [
        (0, True, "c", "['1']"), (0, True, "d", "None"), (3, False, "None", "None")]


def test_inferred_paths_include_objects_in_some_messages_only(spark):
    bodies = [{"a": {"b": {"c": 1}}, "t": '{"{{'}, {"a": 5}]
    found = cj.infer_json_mapping(cj.with_body(msgs(spark, [(None, json.dumps(b)) for b in bodies]))).collect()
    assert {(r["path"], r["type"]) for r in found} == {
        ("a", "string"), ("a.b", "jsonobject"), ("a.b.c", "long"), ("t", "string")}


def test_inferred_arrays_take_the_type_of_filled_ones(spark):
    bodies = [{"c": [], "n": [], "e": [], "m": []}, {"c": [{"x": 1}], "n": [1, 2.5], "e": [None], "m": "text"}]
    found = cj.infer_json_mapping(cj.with_body(msgs(spark, [(None, json.dumps(b)) for b in bodies]))).collect()
    assert {(r["path"], r["type"]) for r in found} == {
        ("c", "jsonarray"), ("c[].x", "long"), ("n", "doublearray"), ("e", "stringarray"), ("m", "string")}


def test_keyed_read_pushes_few_keys_and_reads_all_otherwise(spark):
    from changeflow.operators.lookup import keyed_read

    table = spark.createDataFrame([(i, f"v{i}") for i in range(100)], "k int, v string")
    seen = []

    def read(values):
        seen.append(values)
        return table if values is None else table.where(F.col("k").isin(values))

    few = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    assert sorted(r["k"] for r in keyed_read(read, few, "k", cap=5).collect()) == [1, 2]
    many = spark.createDataFrame([(i,) for i in range(10)], "k int")
    assert keyed_read(read, many, "k", cap=5).count() == 100
    assert sorted(seen[0]) == [1, 2] and seen[1] is None


def test_cast_rows_splits_rejects(spark):
    tuples = [["1", "2024-03-01 10:00:00", "u", "5", "1"], ["2", "2024-03-01 10:00:00", "u", "x", "1"]]
    tup = envelope.data_tuples(msgs(spark, [(None, body(NS, tuples))]), "mysql.db1.bank.acct")
    rows, rejects = envelope.cast_rows(tup, COLUMNS, "strict", "id")
    assert [r["id"] for r in rows.collect()] == [5]
    assert [r["reason"] for r in rejects.collect()] == ["bad_cell"]
    lenient, none = envelope.cast_rows(tup, COLUMNS, "lenient")
    assert lenient.count() == 2 and none.count() == 0


def test_as_changes_maps_ops_and_times(spark):
    df = spark.createDataFrame([(7, "1709287872", "INS"), (8, "2024/03/01 10:11:12", "TRUNC")], "seq long, t string, o string")
    out = cj.as_changes(df, "seq", "t", "o", "i:INS,u:UPD,d:DEL").collect()
    assert [(r["ums_id_"], r["ums_op_"]) for r in out] == [(7, "i"), (8, None)]
    assert out[1]["ums_ts_"] == dt.datetime(2024, 3, 1, 10, 11, 12)


def test_idle_flow_progress_rows(spark):
    from changeflow.operators.monitoring import idle_flow_progress

    control = spark.createDataFrame([("ns.a", T0), ("ns.b", T0)], "namespace string, ts timestamp")
    flows = spark.createDataFrame([("fa", "ns.a"), ("fb", "ns.b"), ("fc", "ns.c")], "flow string, namespace string")
    active = spark.createDataFrame([("ns.b",)], "namespace string")
    out = idle_flow_progress(control, flows, active).collect()
    assert [(r["flow"], r["rows"]) for r in out] == [("fa", 0)]


def test_key_parts_and_namespace_globs(spark):
    from changeflow.functions.values import key_sub
    from changeflow.operators.routing import match_namespaces

    df = spark.createDataFrame([("abcdef",), ("ab",)], "s string")
    got = df.select(key_sub("s", 3).alias("a"), key_sub("s", -3).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [("abc", "def"), ("ab", "ab")]
    names = spark.createDataFrame([("mysql.core01.bank.account.3.0.0",), ("oracle.crm02.crm.contact.1.0.0",)],
                                  "namespace string")
    kept = match_namespaces(names, ["mysql.*.bank.*"]).collect()
    assert [r["namespace"] for r in kept] == ["mysql.core01.bank.account.3.0.0"]

"""Versioned merge rules on small hand-written change sets, and their properties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators import changes as ch

SCHEMA = "k string, v int, ums_id_ bigint, ums_ts_ timestamp, ums_op_ string"
STATE_SCHEMA = "k string, v int, ums_id_ bigint, ums_ts_ timestamp, ums_active_ int"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def change(k, op, i, v=None, seconds=None):
    return (k, v if v is not None else i, i, T0 + dt.timedelta(seconds=seconds if seconds is not None else i), op)


def merged(spark, rows, state_rows=()):
    target = spark.createDataFrame(list(state_rows), STATE_SCHEMA)
    out = ch.merge_changes(target, spark.createDataFrame(rows, SCHEMA), ["k"])
    return {r["k"]: (r["ums_id_"], r["ums_active_"], r["v"]) for r in out.collect()}


def snap(spark, rows):
    out = ch.snapshot(spark.createDataFrame(rows, SCHEMA), ["k"])
    return {r["k"]: (r["ums_id_"], r["v"]) for r in out.collect()}


# Arrival-order cases: op and id of each change, the merged target and the snapshot.
CASES = [
    ([("i", 1), ("u", 3), ("u", 2)], (3, 1), (3,)),
    ([("i", 1), ("i", 1)], (1, 1), (1,)),
    ([("d", 5), ("i", 4)], (5, 0), None),
    ([("i", 1), ("d", 2), ("i", 3)], (3, 1), (3,)),
]


@pytest.mark.parametrize("ops,target,snapshot", CASES)
def test_merge_and_snapshot_cases(spark, ops, target, snapshot):
    rows = [change("a", op, i) for op, i in ops]
    got = merged(spark, rows)["a"]
    assert got[:2] == target
    snaps = snap(spark, rows)
    assert (snaps["a"][:1] if "a" in snaps else None) == snapshot


def test_before_image_shares_update_id(spark):
    rows = [change("a", "i", 1), change("a", "b", 2, v=100), change("a", "u", 2, v=200)]
    assert merged(spark, rows)["a"] == (2, 1, 200)
    assert snap(spark, rows)["a"] == (2, 200)


def test_keys_that_would_collide_when_joined_with_underscores(spark):
    schema = "k1 string, k2 string, v int, ums_id_ bigint, ums_ts_ timestamp, ums_op_ string"
    rows = [("a_b", "c", 1, 1, T0, "i"), ("a", "b_c", 2, 2, T0, "i")]
    out = ch.compact(spark.createDataFrame(rows, schema), ["k1", "k2"])
    assert out.count() == 2


def test_null_keys_are_left_out_and_quarantined(spark):
    rows = [change(None, "i", 1), change("a", "i", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert set(merged(spark, rows)) == {"a"}
    assert ch.null_key_rows(df, ["k"]).count() == 1


def test_stored_row_wins_version_ties_and_older_changes(spark):
    state = [("a", 10, 5, T0, 1), ("b", 20, 5, T0, 1)]
    rows = [change("a", "u", 5, v=99), change("b", "u", 4, v=99)]
    got = merged(spark, rows, state)
    assert got == {"a": (5, 1, 10), "b": (5, 1, 20)}


def test_delete_of_unknown_key_is_stored_inactive(spark):
    assert merged(spark, [change("z", "d", 7)]) == {"z": (7, 0, 7)}


def test_upsert_ignores_stored_version(spark):
    target = spark.createDataFrame([("a", 10, 9, T0, 1)], STATE_SCHEMA)
    out = ch.upsert(target, spark.createDataFrame([change("a", "u", 3, v=33)], SCHEMA), ["k"]).collect()
    assert [(r["ums_id_"], r["v"]) for r in out] == [(3, 33)]


def test_merge_is_independent_of_order_duplication_and_batches(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1, 200):
        rows.append(change(f"k{rnd.randrange(12)}", rnd.choice("iudb"), i, v=rnd.randrange(1000)))
    once = merged(spark, rows)
    shuffled = rows[:] + rows[:50]
    rnd.shuffle(shuffled)
    assert merged(spark, shuffled) == once
    # Applied in three batches, each merged into the previous state.
    state = spark.createDataFrame([], STATE_SCHEMA)
    for part in (shuffled[0::3], shuffled[1::3], shuffled[2::3]):
        state = ch.merge_changes(state, spark.createDataFrame(part, SCHEMA), ["k"])
    batched = {r["k"]: (r["ums_id_"], r["ums_active_"], r["v"]) for r in state.collect()}
    assert batched == once


def test_live_merged_rows_equal_the_snapshot(spark):
    rnd = random.Random(11)
    rows = [change(f"k{rnd.randrange(20)}", rnd.choice("iud"), i) for i in range(1, 150)]
    live = {k: (i, v) for k, (i, a, v) in merged(spark, rows).items() if a == 1}
    assert live == snap(spark, rows)


def test_split_merge_agrees_with_single_table_merge(spark):
    rnd = random.Random(3)
    rows = [change(f"k{rnd.randrange(15)}", rnd.choice("iud"), i) for i in range(1, 120)]
    state_rows = [(f"k{j}", j, 60, T0, 1) for j in range(0, 15, 2)]
    single = merged(spark, rows, state_rows)
    state = spark.createDataFrame(state_rows, STATE_SCHEMA)
    data = state.where("ums_active_ = 1").select("k", "v")
    ledger = state.select("k", "ums_id_", "ums_ts_", "ums_active_")
    new_data, new_ledger = ch.merge_split(data, ledger, spark.createDataFrame(rows, SCHEMA), ["k"])
    assert {r["k"]: r["v"] for r in new_data.collect()} == {k: v for k, (_, a, v) in single.items() if a == 1}
    assert {r["k"]: (r["ums_id_"], r["ums_active_"]) for r in new_ledger.collect()} == {
        k: (i, a) for k, (i, a, _) in single.items()
    }


def test_pair_before_after_pairs_across_the_whole_input(spark):
    schema = "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, k string, v int"
    rows = [(1, T0, "i", "a", 1), (2, T0, "b", "a", 1), (2, T0, "U", "a", 5), (3, T0, "u", "a", 7),
            (2, T0, "U", "a", 5)]
    out = ch.pair_before_after(spark.createDataFrame(rows, schema).repartition(3), ["v"]).collect()
    got = sorted((r["ums_id_"], r["ums_op_"], r["ums_b_v"]) for r in out)
    assert got == [(1, "i", None), (2, "U", 1)]


def test_edit_table_uses_three_valued_logic(spark):
    df = spark.createDataFrame([(1, None, 70), (2, "x", 70), (3, None, None)], "id int, city string, age int")
    out = ch.edit_table(df, F.expr("age >= 60 AND city = 'x'"), {"city": F.lit("y")}, F.expr("city IS NULL AND age > 60"))
    assert sorted((r["id"], r["city"]) for r in out.collect()) == [(2, "y"), (3, None)]


CHANGE = st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["i", "u", "d", "b", "I", "D"]),
                   st.integers(min_value=1, max_value=8), st.integers(min_value=0, max_value=5))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CHANGE, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_merge_ignores_order_and_repeats(spark, changes, rnd):
    rows = [(k, v, i, T0 + dt.timedelta(seconds=i), op) for k, op, i, v in changes]
    once = merged(spark, rows)
    replayed = rows + rows[: len(rows) // 2]
    rnd.shuffle(replayed)
    assert merged(spark, replayed) == once
    # Merging the result again with the same changes changes nothing.
    state = ch.merge_changes(spark.createDataFrame([], STATE_SCHEMA), spark.createDataFrame(rows, SCHEMA), ["k"])
    again = ch.merge_changes(state, spark.createDataFrame(replayed, SCHEMA), ["k"])
    assert {r["k"]: (r["ums_id_"], r["ums_active_"], r["v"]) for r in again.collect()} == once

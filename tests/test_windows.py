"""Row offsets over range partitions equal lag/lead windows, also for one hot key."""

from __future__ import annotations

import random

from changeflow.operators.windows import row_offsets, row_offsets_by_window
from tests.compare import spark_rows


def test_hot_key_spread_over_partitions(spark):
    rnd = random.Random(5)
    rows = [("hot", i, rnd.randrange(100)) for i in range(3000)]
    rows += [(f"k{j % 40}", j, rnd.randrange(100)) for j in range(600)]
    rows += [(None, 7, 1), (None, 8, 2)]
    df = spark.createDataFrame(rows, "k string, seq int, v int")
    offsets = {"prev": -1, "next2": 2, "back3": -3}
    spread = row_offsets(df, ["k"], ["seq"], "v", offsets, partitions=16)
    assert "Python" not in spread._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(spread) == spark_rows(row_offsets_by_window(df, ["k"], ["seq"], "v", offsets))


def test_tiny_and_empty_partitions(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 1, 30)], "k string, seq int, v int")
    got = row_offsets(df, ["k"], ["seq"], "v", {"prev": -1}, partitions=8)
    assert sorted((r["k"], r["seq"], r["prev"]) for r in got.collect()) == [("a", 1, None), ("a", 2, 10), ("b", 1, None)]

"""Retry-safe table versions and parts."""

from __future__ import annotations

import os
import tempfile

from changeflow.sinks import tables


def test_versions_are_written_once_and_newest_wins(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    first = tables.write_version(spark.createDataFrame([(1,)], "x int"), root, 1)
    again = tables.write_version(spark.createDataFrame([(99,)], "x int"), root, 1)
    assert again.removeprefix("file:") == first.removeprefix("file:")
    tables.write_version(spark.createDataFrame([(2,)], "x int"), root, 2)
    # A folder without the commit marker (a crashed attempt) is ignored.
    os.makedirs(os.path.join(root, "group=000000", "v=000000000003.crashed"))
    assert [r["x"] for r in tables.read_version(spark, root, "x int").collect()] == [2]
    assert [r["x"] for r in tables.read_version(spark, root, "x int", before=2).collect()] == [1]


def test_parts_append_once_per_number(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="parts-"), "p")
    tables.write_part(spark.createDataFrame([(1,)], "x int"), root, 0)
    tables.write_part(spark.createDataFrame([(1,)], "x int"), root, 0)
    tables.write_part(spark.createDataFrame([(2,)], "x int"), root, 1)
    assert sorted(r["x"] for r in tables.read_parts(spark, root, "x int").collect()) == [1, 2]
    assert tables.read_parts(spark, os.path.join(root, "missing"), "x int").count() == 0

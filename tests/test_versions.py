"""Versioned tables: whole and partitioned commits, readers see the newest version of each part."""

from __future__ import annotations

import tempfile

from tablewright.operators.versions import commit_version, committed, current_parts, last_tag, read_current


def test_partitioned_commit_rewrites_only_named_parts(spark):
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    first = spark.createDataFrame([(1, "a", "m1"), (2, "b", "m2"), (3, "c", "m3")], "k int, v string, p string")
    commit_version({"t": first}, root, tag=0, writer="w", partitions={"t": ("p", ["m1", "m2", "m3"])})
    second = spark.createDataFrame([(2, "B", "m2"), (4, "d", "m4")], "k int, v string, p string")
    commit_version({"t": second}, root, tag=1, writer="w", partitions={"t": ("p", ["m2", "m4"])})
    parts = current_parts(spark, root, "t")
    assert set(parts) == {"m1", "m2", "m3", "m4"}
    assert parts["m1"].split("/v-")[1][:20] < parts["m2"].split("/v-")[1][:20]
    rows = sorted(tuple(r) for r in read_current(spark, root, "k int, v string", name="t").collect())
    assert rows == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    only = sorted(tuple(r) for r in read_current(spark, root, "k int, v string", name="t", parts=["m2"]).collect())
    assert only == [(2, "B")]
    assert last_tag(spark, root, "w") == 1 and last_tag(spark, root, "other") is None
    assert committed(spark, root).count() == 5


def test_whole_commit_replaces_for_readers(spark):
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    assert read_current(spark, root) is None
    commit_version(spark.createDataFrame([(1,)], "x int"), root)
    commit_version(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r.x for r in read_current(spark, root, "x int").collect()) == [2, 3]

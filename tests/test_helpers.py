"""Distributed helpers: global positions without a single-task window, and
whole-table versions behind a pointer."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stagecraft.operators.joins import bounded_broadcast
from stagecraft.operators.ranking import with_global_index
from stagecraft.sinks.versioned import current_version, read_current, write_version


def test_global_index_matches_a_python_sort(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), f"id{i:04d}") for i in range(2000)]  # many equal first keys
    df = spark.createDataFrame(rows, "k int, id string").repartition(13)
    out = with_global_index(df, [F.col("k").desc(), F.col("id").asc()], "pos").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(((r["k"], r["id"]), r["pos"]) for r in out)
    assert [p for _, p in sorted(got, key=lambda t: t[1])] == list(range(len(rows)))
    assert [kv for kv, _ in sorted(got, key=lambda t: t[1])] == want


def test_global_index_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "k int, id string")
    assert with_global_index(df, [F.col("k"), F.col("id")]).count() == 0


def test_versions_switch_whole(spark, tmp_path):
    root = str(tmp_path / "rules")
    assert current_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, root)
    first = write_version(spark.createDataFrame([(1, "a")], "id int, v string"), root)
    second = write_version(spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string"), root)
    assert first != second and current_version(spark, root) == second
    assert sorted(r["id"] for r in read_current(spark, root).collect()) == [2, 3]
    (tmp_path / "rules" / "version-3").mkdir()  # a write that was cut off
    assert current_version(spark, root) == second
    assert write_version(spark.range(1), root) == "version-4"


def test_bounded_broadcast_only_marks_small_sides(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in small.join(bounded_broadcast(small, max_rows=50), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    assert "broadcast" not in big.join(bounded_broadcast(big, max_rows=50), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()

"""Streaming jobs: restart without losing or repeating input, and late rows
that never replace newer ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comparisons import data_root
from stagecraft.sinks.tables import read_datasets
from stagecraft.streaming.refresh import _process_batch, refresh_staging_on_arrival
from stagecraft.streaming.run_state import maintain_run_states


def _rows(spark, path):
    return sorted(tuple(r) for r in read_datasets(spark, path).select(
        "dataset_id", "file_id", "line_no", "nom", "ville").collect())


def test_refresh_restarts_and_ignores_late_older_files(spark, tmp_path):
    landed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "landed_files.parquet"))
    ok = landed.where((F.col("http_status") == 200) & (F.length("body") > 0))
    newest = ok.groupBy("dataset_id").agg(F.max(F.struct("fetched_at", "file_id")).alias("n")) \
        .select("dataset_id", F.col("n.file_id").alias("file_id"))
    # A made-up late copy of each newest file: a new id but an older fetch time.
    late = (ok.join(newest, ["dataset_id", "file_id"], "left_semi")
            .withColumn("file_id", F.col("file_id") + 100000)
            .withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 30 DAYS")))
    src = str(tmp_path / "src")
    first, second = landed.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(os.path.join(src, "a"))
    root = str(tmp_path / "stream")
    staging = refresh_staging_on_arrival(spark, os.path.join(src, "*"), root)
    second.coalesce(1).write.parquet(os.path.join(src, "b"))
    late.coalesce(1).write.parquet(os.path.join(src, "c"))
    staging = refresh_staging_on_arrival(spark, os.path.join(src, "*"), root)
    once = refresh_staging_on_arrival(spark, os.path.join(src, "*"), str(tmp_path / "once"))
    got = _rows(spark, staging)
    assert got == _rows(spark, once)
    assert {r[1] for r in got} <= {r["file_id"] for r in newest.collect()}


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    # Made-up downloads: the newest file of d1 holds only a header.
    schema = "file_id long, dataset_id string, http_status int, fetched_at timestamp, body binary"
    day = [dt.datetime(2026, 1, n + 1) for n in range(3)]
    old = spark.createDataFrame([(1, "d1", 200, day[0], b"nom,ville\na,b\n"), (2, "d2", 200, day[0], b"nom,ville\nc,d\n")], schema)
    new = spark.createDataFrame([(3, "d1", 200, day[1], b"nom,ville\n"), (4, "d2", 500, day[2], b"nom\nx\n")], schema)
    state, staging = str(tmp_path / "state"), str(tmp_path / "staging")
    for number, batch in ((0, old), (0, old), (1, new), (1, new)):
        _process_batch(spark, batch, number, state, staging)
    assert [(r[0], r[1], r[3]) for r in _rows(spark, staging)] == [("d2", 2, "c")]


def test_run_state_restart_matches_one_shot(spark, tmp_path):
    runs = spark.read.parquet(os.path.join(data_root(), "odd", "dag_runs.parquet"))
    src = str(tmp_path / "runs")
    a, b = runs.randomSplit([0.6, 0.4], seed=3)
    a.coalesce(1).write.parquet(os.path.join(src, "a"))
    root = str(tmp_path / "state")
    maintain_run_states(spark, os.path.join(src, "*"), root)
    # Replaying rows already seen, plus the rest, must change nothing but add the rest.
    b.unionByName(a.limit(50)).coalesce(1).write.parquet(os.path.join(src, "b"))
    out = maintain_run_states(spark, os.path.join(src, "*"), root)
    once = maintain_run_states(spark, os.path.join(src, "*"), str(tmp_path / "once"))
    cols = ["dataset_id", "dag_id", "dag_run_id", "status"]
    assert sorted(map(tuple, spark.read.parquet(out).select(cols).collect())) == \
        sorted(map(tuple, spark.read.parquet(once).select(cols).collect()))

"""Latest run per dataset, maintained from the run listing read as a stream.

A streaming aggregation keeps, per dataset, the maximum of an ordering key:
runs with a start date beat runs without one; among them the later start
wins; runs without a start compare by logical date; remaining ties go to the
larger (dag_id, dag_run_id).  The maximum is order-independent, so late rows
with an older start never replace a newer run and repeated rows change
nothing.  The state lives in the stream checkpoint, so a restart resumes it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.session import LAYOUT_VERSION, scratch_path
from stagecraft.streaming.refresh import stream_source


def latest_run_key() -> Column:
    has_start = F.col("start_date").isNotNull()
    return F.struct(
        has_start.alias("has_start"),
        F.col("start_date").alias("start_date"),
        F.when(~has_start, F.col("logical_date")).alias("logical_date"),
        F.col("dag_id").alias("dag_id"),
        F.col("dag_run_id").alias("dag_run_id"),
        F.col("state").alias("state"),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Aggregation usable on a batch or a streaming DataFrame of runs."""
    return (runs.withColumn("dataset_id", F.substring_index("dag_run_id", "_", 1))
            .groupBy("dataset_id").agg(F.max(latest_run_key()).alias("latest")))


def _present(df: DataFrame) -> DataFrame:
    status = F.when(F.col("latest.state") == "failed", F.lit("error")).otherwise(F.col("latest.state"))
    return df.select("dataset_id", F.col("latest.dag_id").alias("dag_id"),
                     F.col("latest.dag_run_id").alias("dag_run_id"),
                     F.col("latest.start_date").alias("start_date"), status.alias("status"))


def maintain_run_states(spark: SparkSession, runs_path: str, root: str, every: str | None = None) -> str:
    """Maintain the latest run per dataset from the run listing under
    ``runs_path``; return the folder of the result table.  Without ``every``
    the listing is drained and the call returns; with an interval the stream
    keeps running and this call blocks until it is stopped."""
    schema = spark.read.parquet(runs_path).schema
    out = os.path.join(root, "latest")
    stream = spark.readStream.schema(schema).parquet(runs_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: every batch carries the whole (small) per-dataset table.
        _present(batch).write.mode("overwrite").parquet(out)

    writer = (latest_runs(stream).writeStream.outputMode("complete")
              .foreachBatch(write)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    return out


def run_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dataset's most recent run and its user-facing status, after the
    whole run listing has streamed through."""
    source = stream_source(base_dir, "dag_runs")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    out = maintain_run_states(spark, source, scratch_path(spark, "streams", LAYOUT_VERSION, f"run-state-{tag}"))
    return spark.read.parquet(out)


# Reference SQL of the drained result (DuckDB).
RUN_STATE_STREAM_SQL = """
WITH r AS (SELECT split_part(dag_run_id, '_', 1) AS dataset_id, * FROM dag_runs),
k AS (SELECT dataset_id, arg_max({'dag_id': dag_id, 'dag_run_id': dag_run_id, 'start_date': start_date, 'state': state},
        (start_date IS NOT NULL, coalesce(start_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
         CASE WHEN start_date IS NULL THEN logical_date ELSE TIMESTAMPTZ '0001-01-01 00:00:00+00' END,
         dag_id, dag_run_id)) AS w
      FROM r GROUP BY dataset_id)
SELECT dataset_id, w.dag_id AS dag_id, w.dag_run_id AS dag_run_id, w.start_date AS start_date,
  CASE WHEN w.state = 'failed' THEN 'error' ELSE w.state END AS status FROM k
"""

"""Arrival-driven refresh of staging tables.

Landed downloads are read as a stream.  Each micro-batch merges its
successful files into the table of *current* files (the newest per dataset by
``fetched_at``, ties to the larger ``file_id``) and re-stages exactly the
datasets whose current file changed, replacing their staging partitions whole.

* Idempotent per micro-batch: a batch starts from the state of the batches
  before it and writes its own under its batch id, so a replay at any point
  gives the same result.
* Restartable: the stream checkpoint records consumed files, and Spark replays
  the batch that a stop cut off.
* A late file with an older ``fetched_at`` never replaces a newer one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.session import LAYOUT_VERSION, scratch_path
from stagecraft.sinks.tables import read_datasets, replace_datasets
from stagecraft.sinks.versioned import newest_complete
from stagecraft.sources.landed import CSV_COLUMNS, body_encoding, csv_rows, decode_body

STATE_KEY = ["dataset_id"]


def stream_source(base_dir: str, table: str) -> str:
    """Stream source path of a stored table: a file glob, since file streams
    read folders and a table may be stored as a single file."""
    return os.path.join(base_dir, f"{table}*.parquet")


def _run_root(spark: SparkSession, source: str, name: str) -> str:
    """Stable folder for one stream over one source (shared checkpoint dir)."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return scratch_path(spark, "streams", LAYOUT_VERSION, f"{name}-{tag}")


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, staging_dir: str) -> None:
    candidates = (batch.where((F.col("http_status") == 200) & (F.length("body") > 0))
                  .select("dataset_id", "file_id", "fetched_at"))
    before = newest_complete(spark, state_dir, prefix="batch=", below=batch_id)
    previous = None if before is None else spark.read.parquet(os.path.join(state_dir, f"batch={before}"))
    pool = candidates if previous is None else candidates.unionByName(previous)
    current = (pool.groupBy(*STATE_KEY).agg(F.max(F.struct("fetched_at", "file_id")).alias("_w"))
               .select("dataset_id", F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.file_id").alias("file_id")))
    current.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch={batch_id}"))
    current = spark.read.parquet(os.path.join(state_dir, f"batch={batch_id}"))
    changed = current.select("dataset_id", "file_id")
    if previous is not None:
        changed = changed.join(previous.select("dataset_id", "file_id"), ["dataset_id", "file_id"], "left_anti")
    files = batch.join(changed, ["dataset_id", "file_id"], "left_semi")
    files = files.withColumn("_enc", body_encoding(F.col("body")))
    decoded = files.select("dataset_id", "file_id",
                           decode_body(F.col("body"), F.col("_enc")).alias("text"))
    replace_datasets(csv_rows(decoded), staging_dir, replaced=changed.select("dataset_id"))


def refresh_staging_on_arrival(spark: SparkSession, landed_path: str, root: str,
                               every: str | None = None, files_per_batch: int | None = None) -> str:
    """Refresh staging tables under ``root`` from the landed files under
    ``landed_path`` and return the staging folder.

    Without ``every`` the files present are drained and the call returns;
    with an interval such as ``"5 minutes"`` the stream keeps running and
    this call blocks until it is stopped.  ``files_per_batch`` bounds how many
    files a micro-batch takes; without it a batch takes all that have arrived."""
    schema = spark.read.parquet(landed_path).schema
    state_dir = os.path.join(root, "state")
    staging_dir = os.path.join(root, "staging")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landed_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: _process_batch(spark, df, bid, state_dir, staging_dir))
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    return staging_dir


def refresh_on_arrival_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging content of each dataset after every landed file has arrived:
    the decoded rows of its newest successful CSV file."""
    source = stream_source(base_dir, "landed_files")
    staging = refresh_staging_on_arrival(spark, source, _run_root(spark, source, "landed-refresh"))
    return read_datasets(spark, staging).select("dataset_id", "file_id", "line_no", *CSV_COLUMNS)

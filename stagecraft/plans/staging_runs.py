"""One staging run for every dataset: each source by the reader for its type, failures included.

Files, feature layers and database copies keep the columns of their kind, so
each kind has its own store under the staging folder.  A run that fails stages
nothing and leaves the dataset's previous staging; all runs, with their row
counts and reasons, are added to the run history.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.text import file_extension, file_type_of_extension, identifier_problem
from stagecraft.plans.staging import DB_URI_PATTERN
from stagecraft.session import scratch_path, ship_library
from stagecraft.sinks.tables import replace_datasets
from stagecraft.sources.feature_pages import LAYER_KEY, feature_rows, page_layers
from stagecraft.sources.records import READERS, RECORDS, read_records

FILE_ROUTES = ["file", "url", "ftp"]
STAGING_DAG = "staging_dag"
OUTCOME = ["dataset_id", "row_count", "reason"]


def _counted(routed: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Replace the staging of the ``routed`` datasets by ``rows``; rows staged by dataset, 0 for an empty source."""
    written = replace_datasets(rows, path, replaced=routed)
    counts = written.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (routed.select("dataset_id").join(counts, "dataset_id", "left")
            .select("dataset_id", F.coalesce("_rows", F.lit(0)).cast("long").alias("row_count"), F.lit(None).cast("string").alias("reason")))


def _failed(df: DataFrame, reason) -> DataFrame:
    return df.select("dataset_id", F.lit(None).cast("long").alias("row_count"), reason.alias("reason"))


def stage_newest_files(spark: SparkSession, datasets: DataFrame, downloads: DataFrame, path: str) -> DataFrame:
    """Stage each dataset's newest download; of equal times, that with the larger ``file_id``."""
    ship_library(spark)
    newest = (downloads.join(datasets.select("dataset_id"), "dataset_id", "left_semi").groupBy("dataset_id")
              .agg(F.max(F.struct("fetched_at", "file_id"))["file_id"].alias("file_id")))
    files = (downloads.join(newest.select("file_id"), "file_id", "left_semi")
             .withColumn("file_type", file_type_of_extension(file_extension(F.col("file_name")))))
    readable = files.where(F.col("file_type").isin(list(READERS)))
    # Read once: a file's first row says whether the rest may be staged.
    decoded = scratch_path(spark, f"downloads-{uuid.uuid4().hex}")
    readable.select("file_id", "dataset_id", "file_type", "body").mapInPandas(read_records, RECORDS).write.parquet(decoded)
    records = spark.read.schema(RECORDS).parquet(decoded)
    heads = records.where("line_no = 0")
    staged = _counted(heads.where("problem IS NULL"), records.where("line_no > 0").drop("problem"), path)
    without = datasets.join(heads.select("dataset_id"), "dataset_id", "left_anti").join(newest, "dataset_id", "left")
    missing = F.when(F.col("file_id").isNull(), F.lit("no downloaded file")).otherwise(F.lit("file type not supported"))
    return staged.unionByName(_failed(heads.where("problem IS NOT NULL"), F.col("problem"))).unionByName(_failed(without, missing))


def stage_feature_layers(datasets: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Stage the layer that each dataset names by its service and layer."""
    named = datasets.select("dataset_id", F.col("source_url").alias("service_url"), F.col("source_layer").alias("layer"))
    wanted = pages.join(named.select(*LAYER_KEY).distinct(), LAYER_KEY, "left_semi")
    found = named.join(page_layers(wanted).select(*LAYER_KEY, "_all_ok"), LAYER_KEY, "left")
    rows = feature_rows(wanted).join(named, LAYER_KEY)
    reason = F.when(F.col("_all_ok").isNull(), F.lit("no page of the layer")).otherwise(F.lit("a page of the layer does not parse"))
    return _counted(found.where("_all_ok = 1"), rows, path).unionByName(_failed(found.where("coalesce(_all_ok, 0) = 0"), reason))


def stage_database_tables(datasets: DataFrame, source_rows: DataFrame, path: str) -> DataFrame:
    """Copy the source table of each dataset with a well-formed URI; ``source_rows`` has its rows by ``dataset_id``."""
    formed = F.coalesce(F.col("source_url").rlike(DB_URI_PATTERN), F.lit(False))
    good = datasets.where(formed)
    rows = source_rows.join(good.select("dataset_id"), "dataset_id", "left_semi")
    return _counted(good, rows, path).unionByName(_failed(datasets.where(~formed), F.lit("malformed source URI")))


def run_staging(spark: SparkSession, datasets: DataFrame, routes: DataFrame, downloads: DataFrame, pages: DataFrame,
                source_rows: DataFrame, warehouse: str, at: dt.datetime | None = None) -> DataFrame:
    """Stage all ``datasets`` by their ``routes`` (``dataset_id``, ``route``) and record a run for each.

    Returns ``dataset_id``, ``route``, ``state``, ``row_count`` and ``reason``
    of the runs, as written to ``run_history`` under ``warehouse``.
    """
    routed = datasets.join(routes.select("dataset_id", "route"), "dataset_id")
    problem = identifier_problem(F.col("staging_table_name"))
    refused = routed.where((F.col("route") == "error") | problem.isNotNull())
    sound = routed.where((F.col("route") != "error") & problem.isNull())
    staging = os.path.join(warehouse, "staging")
    outcomes = (
        stage_newest_files(spark, sound.where(F.col("route").isin(FILE_ROUTES)), downloads, os.path.join(staging, "files"))
        .unionByName(stage_feature_layers(sound.where("route = 'api'"), pages, os.path.join(staging, "features")))
        .unionByName(stage_database_tables(sound.where("route = 'database'"), source_rows, os.path.join(staging, "database")))
        .unionByName(_failed(refused, F.when(F.col("route") == "error", F.lit("source type not supported"))
                             .otherwise(F.concat(F.lit("invalid staging table name: "), problem)))))
    at = at or dt.datetime.now(dt.timezone.utc)
    history = os.path.join(warehouse, "run_history", f"run-{uuid.uuid4().hex}")
    state = F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("failed"))
    runs = outcomes.select(*OUTCOME).join(routes.select("dataset_id", "route"), "dataset_id").select(
        F.concat_ws("_", "dataset_id", F.lit(uuid.uuid4().hex[:12])).alias("dag_run_id"), F.lit(STAGING_DAG).alias("dag_id"),
        F.lit(at).alias("logical_date"), "dataset_id", "route", state.alias("state"), "row_count", "reason")
    runs.write.parquet(history)
    return spark.read.schema(runs.schema).parquet(history).select("dataset_id", "route", "state", "row_count", "reason")

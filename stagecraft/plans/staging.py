"""Staging flows: source rows -> staging tables, and scheduled refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.schedule import PRESET_CRONS, last_fire, utc_literal
from stagecraft.plans.process import refresh_datasets
from stagecraft.sinks.tables import replace_datasets

DB_URI_PATTERN = r"(?s)^db://([^/]+)/([^/]+)/(.+)\z"
SOURCE_KEY = ["db_key", "source_schema", "source_table"]


def stage_rows(spark: SparkSession, rows: DataFrame, staging_dir: str) -> DataFrame:
    """Write rows (with ``dataset_id``) as staging, replacing each dataset's
    staging whole, and return the rows staged per dataset, read back."""
    return replace_datasets(rows, staging_dir).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("staged_rows"))


def database_sources(datasets: DataFrame) -> DataFrame:
    """Database datasets with the (key, schema, table) their URI names; rows
    with a malformed URI are left out (their staging run fails)."""
    ok = F.coalesce(F.col("source_url").rlike(DB_URI_PATTERN), F.lit(False))
    d = datasets.where((F.col("source_import_type") == "database") & ok)
    return d.select("dataset_id",
                    F.regexp_extract("source_url", DB_URI_PATTERN, 1).alias("db_key"),
                    F.regexp_extract("source_url", DB_URI_PATTERN, 2).alias("source_schema"),
                    F.regexp_extract("source_url", DB_URI_PATTERN, 3).alias("source_table"))


def copy_database_tables(spark: SparkSession, datasets: DataFrame, source_rows: DataFrame,
                         staging_dir: str) -> DataFrame:
    """Copy the source table named by each database dataset's URI into that
    dataset's staging table.

    ``source_rows`` holds the rows of the source tables keyed by
    (db_key, source_schema, source_table) -- in production a partitioned JDBC
    read per source.  Returns the rows staged per dataset.
    """
    targets = database_sources(datasets)
    rows = source_rows.join(targets, SOURCE_KEY).drop(*SOURCE_KEY)
    return stage_rows(spark, rows, staging_dir)


def due_at(datasets: DataFrame, at: dt.datetime) -> DataFrame:
    """Datasets whose preset schedule fired since their last retrieval."""
    d = datasets.where(F.col("schedule").isin(list(PRESET_CRONS)))
    fire = last_fire(F.col("schedule"), utc_literal(at))
    return d.where(F.col("last_retrieval_at").isNull() | (F.col("last_retrieval_at") < fire))


def scheduled_refresh(spark: SparkSession, datasets: DataFrame, fresh_rows: DataFrame, warehouse: str,
                      at: dt.datetime) -> DataFrame:
    """Refresh every dataset whose schedule is due at ``at``."""
    due = due_at(datasets, at)
    fresh = fresh_rows.join(due.select("dataset_id"), "dataset_id", "left_semi")
    return refresh_datasets(spark, due, fresh, warehouse)

"""Processing flows: staging -> final tables, direct or with a fresh re-stage.

``process_staged`` is the direct mode: every dataset's staged rows go through
its own configuration (one narrow stage after a join with the compiled
per-dataset plans) and the final tables of accepted datasets are replaced
whole; refused datasets keep their previous table.

``refresh_datasets`` is the refresh mode: fresh source rows are first written
to a temporary staging folder made by this run, processed as in direct mode,
and the temporary staging is removed in every case.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.values import to_number
from stagecraft.operators.bulk_transform import dataset_plans, kept_rows, own_column_text, row_geometries, transform_rows
from stagecraft.session import scratch_path
from stagecraft.sinks.tables import append_rows, read_datasets, replace_datasets
from stagecraft.sinks.versioned import remove_own_folder

# Share of non-numeric X or Y above which points are refused.
MAX_BAD_COORDINATE_SHARE = 0.8


def checked_plans(spark: SparkSession, datasets: DataFrame, staged: DataFrame, warehouse: str) -> DataFrame:
    """The compiled plan of every dataset with the ``reason`` it is refused for, null for an accepted one.

    Refusals known from the configuration alone (an empty or repeated output
    name, no column kept, a filter without a known operator or a value, an
    unknown CRS, X/Y set wrongly) need no data.  The
    coordinate gate is aggregated only over the datasets that build points.
    The plans are written once, so that no later step compiles them again.
    """
    plans = dataset_plans(datasets)
    known = (F.when(F.col("bad_names"), F.lit("column_names")).when(F.col("no_columns"), F.lit("no_columns"))
             .when(F.col("bad_filters"), F.lit("filters"))
             .when(F.col("bad_crs"), F.lit("crs")).when(F.col("xy_invalid"), F.lit("xy_config")))
    plans = _stored(spark, plans.withColumn("reason", known), warehouse)

    def bad_share(source: str):
        return F.avg(F.when(to_number(own_column_text(F.col(source))).isNull(), 1.0).otherwise(0.0))

    gate = (kept_rows(staged, plans.where("has_xy AND reason IS NULL")).groupBy("dataset_id")
            .agg(bad_share("x_source").alias("bad_x"), bad_share("y_source").alias("bad_y"))
            .where(F.greatest("bad_x", "bad_y") > MAX_BAD_COORDINATE_SHARE)
            .select("dataset_id", F.lit("coordinates").alias("_gate")))
    gate = _stored(spark, gate, warehouse)
    return plans.join(gate, "dataset_id", "left").withColumn("reason", F.coalesce("reason", "_gate")).drop("_gate")


def process_staged(spark: SparkSession, datasets: DataFrame, staged: DataFrame, warehouse: str) -> DataFrame:
    """Direct mode over many datasets; returns one status row per dataset.

    A dataset whose filters keep no row writes nothing and keeps its previous
    final table.  The counts are those of the rows that this run wrote.  The
    status is written next to the final tables and read back, so it no longer
    depends on the staged input.
    """
    plans = checked_plans(spark, datasets, staged, warehouse)
    final = transform_rows(kept_rows(staged, plans.where("reason IS NULL")))
    written = (replace_datasets(final, os.path.join(warehouse, "final"), row_ids="row_id")
               .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("final_rows")))
    rows = F.coalesce("final_rows", F.lit(0))
    reason = F.coalesce("reason", F.when(rows == 0, F.lit("no_rows")))
    status = plans.join(written, "dataset_id", "left").select(
        "dataset_id", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"), reason.alias("reason"),
        F.when(F.col("reason").isNull(), rows).alias("kept_rows"), rows.alias("final_rows"), "srid")
    return _stored(spark, status, warehouse)


def append_geometry_rows(spark: SparkSession, datasets: DataFrame, staged: DataFrame, srid: int, warehouse: str) -> DataFrame:
    """Add staged rows, whose geometry is in ``srid``, to the final tables that their datasets have.

    Rows are shaped by their dataset's configuration.  A final table that holds
    geometry in another SRID refuses them and stays as it is.  Returns one row
    per final table: its SRID (null if it holds no geometry), the incoming rows,
    those appended, and the action, 'append' or 'refused'.
    """
    store = os.path.join(warehouse, "final")
    held = read_datasets(spark, store).groupBy("dataset_id").agg(
        F.max(F.when(F.col("geom").isNotNull(), F.col("geom_srid"))).alias("final_srid"))
    fits = F.coalesce(F.col("final_srid") == srid, F.lit(True))
    held = _stored(spark, held.withColumn("action", F.when(fits, F.lit("append")).otherwise(F.lit("refused"))), warehouse)
    plans = checked_plans(spark, datasets.join(held.where("action = 'append'"), "dataset_id", "left_semi"), staged, warehouse)
    rows = transform_rows(kept_rows(staged, plans.where("reason IS NULL"))).withColumn("geom_srid", F.lit(srid))
    appended = append_rows(rows, store, row_ids="row_id").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("appended_rows"))
    incoming = staged.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("incoming_rows"))
    none = F.lit(0).cast("long")
    return (held.join(incoming, "dataset_id", "left").join(appended, "dataset_id", "left")
            .select("dataset_id", "final_srid", F.lit(srid).alias("incoming_srid"), F.coalesce("incoming_rows", none).alias("incoming_rows"),
                    F.coalesce("appended_rows", none).alias("appended_rows"), "action"))


def write_geometries(spark: SparkSession, datasets: DataFrame, staged: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Write the geometry and SRID of every final row of the accepted datasets.

    Returns the written rows and the refused datasets (``dataset_id``,
    ``reason``), which keep the geometries they had.
    """
    plans = checked_plans(spark, datasets, staged, warehouse)
    rows = row_geometries(kept_rows(staged, plans.where("reason IS NULL")))
    written = replace_datasets(rows, os.path.join(warehouse, "geometries"))
    return written, plans.where("reason IS NOT NULL").select("dataset_id", "reason")


def refresh_datasets(spark: SparkSession, datasets: DataFrame, fresh_rows: DataFrame, warehouse: str) -> DataFrame:
    """Refresh mode: stage ``fresh_rows`` (staged-row layout, with
    ``dataset_id``) into temporary staging, process it as in direct mode, and
    always drop the temporary staging.  Datasets without fresh rows are
    reported with reason 'no_source' and keep their final table."""
    temp = scratch_path(spark, "temporary-staging", uuid.uuid4().hex)
    try:
        fresh_rows.write.parquet(temp)
        staged = spark.read.schema(fresh_rows.schema).parquet(temp)
        sourced = staged.select("dataset_id").distinct()
        status = process_staged(spark, datasets.join(sourced, "dataset_id", "left_semi"), staged, warehouse)
    finally:
        remove_own_folder(spark, temp)
    missing = (datasets.select("dataset_id").join(status.select("dataset_id"), "dataset_id", "left_anti")
               .select("dataset_id", F.lit("error").alias("status"), F.lit("no_source").alias("reason"),
                       F.lit(0).cast("long").alias("kept_rows"), F.lit(0).cast("long").alias("final_rows"),
                       F.lit(None).cast("int").alias("srid")))
    return status.unionByName(missing)


def _stored(spark: SparkSession, df: DataFrame, warehouse: str) -> DataFrame:
    """``df`` written to a fresh folder under ``warehouse`` and read back."""
    path = os.path.join(warehouse, "_runs", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

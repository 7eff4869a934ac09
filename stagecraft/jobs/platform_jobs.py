"""Jobs that create or remove what belongs to datasets across the platform's tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.schedule import utc_literal
from stagecraft.jobs.access import owner_display_names
from stagecraft.jobs.catalog import PUBLIC_MAP_SERVER, SHARED_SCHEMAS, is_geographic_flag, service_urls
from stagecraft.jobs.runs import run_dataset_ids
from stagecraft.sinks.catalog import drop_schema_if_empty
from stagecraft.sinks.platform import (FINAL_STORES, STAGING_STORES, change_table, current_table, drop_tables, platform_folder,
                                       remove_rows, set_columns)
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.tables import read_table

UNTITLED = "Untitled Dataset"
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
LEAVING = "Mairie de Saint-Élan"


def metadata_records(spark: SparkSession, base_dir: str, at: dt.datetime = RUN_TIME, public_base: str = PUBLIC_MAP_SERVER,
                     warehouse: str | None = None) -> DataFrame:
    """The catalogue record of every processed dataset that has none: title, contact, dates, service links, lineage.

    The records are written, and each dataset's ``metadata_id`` is set to its own id.
    """
    def iso(time):
        return F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")

    d = read_table(spark, base_dir, "datasets").where("final_table_name IS NOT NULL AND metadata_id IS NULL")
    people = read_table(spark, base_dir, "people").select(F.col("username").alias("owner"), F.when(F.col("email") != "", F.col("email")).alias("contact_email"))
    d = (d.join(owner_display_names(spark, base_dir).select("dataset_id", "display_name"), "dataset_id", "left").join(people, "owner", "left")
         .join(is_geographic_flag(spark, base_dir).select("dataset_id", "is_geographic"), "dataset_id", "left"))
    _, ogcfeatures, wfs, wms = service_urls(F.lower("organization"), F.col("final_table_name"), F.col("is_geographic"), public_base)
    records = d.select(
        "dataset_id", F.when(F.col("title") != "", F.col("title")).otherwise(F.lit(UNTITLED)).alias("title"),
        F.coalesce("display_name", "owner").alias("contact_name"), "contact_email", "organization",
        iso(F.col("created_at")).alias("creation_date"), iso(F.coalesce("last_retrieval_at", utc_literal(at))).alias("publication_date"),
        ogcfeatures.alias("ogcfeatures"), wms.alias("wms"), wfs.alias("wfs"),
        F.concat(F.lit("Imported from staging table "), F.col("staging_table_name")).alias("lineage"))
    root = os.path.join(platform_folder(spark, base_dir, warehouse), "metadata_records")
    write_version(records, root)
    records = read_current(spark, root)
    change_table(spark, base_dir, "datasets", set_columns(records.select("dataset_id", F.col("dataset_id").alias("metadata_id"))
                                                          .toDF("dataset_id", "metadata_id")), warehouse)
    return records


def remove_organization(spark: SparkSession, base_dir: str, organization: str = LEAVING, warehouse: str | None = None) -> DataFrame:
    """Delete all datasets of an organisation with their tables, access rules and runs; what was removed, by dataset.

    Its schema goes too if no table is left in it; the shared schemas never do.
    """
    schema = organization.lower()
    d = (read_table(spark, base_dir, "datasets").where(F.col("organization") == organization)
         .select("dataset_id", "metadata_id", "staging_table_name", "final_table_name"))
    tables = read_table(spark, base_dir, "table_inventory").select("schema_name", "table_name").distinct()

    def held(in_schema: str, column: str, name: str) -> DataFrame:
        return tables.where(F.col("schema_name") == in_schema).select(F.col("table_name").alias(column), F.lit(True).alias(name))

    rules = read_table(spark, base_dir, "access_rules").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_rules"))
    runs = (run_dataset_ids(read_table(spark, base_dir, "dag_runs").select("dag_id", "dag_run_id"))
            .join(d.select("dataset_id"), "dataset_id", "left_semi").distinct())
    removed = (d.join(held("staging", "staging_table_name", "_staging"), "staging_table_name", "left")
               .join(held(schema, "final_table_name", "_final"), "final_table_name", "left")
               .join(rules, "dataset_id", "left").join(runs.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_runs")), "dataset_id", "left")
               .select("dataset_id", "metadata_id", F.coalesce("_staging", F.lit(False)).alias("staging_dropped"),
                       F.coalesce("_final", F.lit(False)).alias("final_dropped"), F.coalesce("_rules", F.lit(0)).cast("long").alias("rules_removed"),
                       F.coalesce("_runs", F.lit(0)).cast("long").alias("runs_removed"), "staging_table_name", "final_table_name"))
    root = os.path.join(platform_folder(spark, base_dir, warehouse), "removed_organizations")
    write_version(removed, root)
    removed = read_current(spark, root)
    for name, in_schema, stores in (("staging", "staging", STAGING_STORES), ("final", schema, FINAL_STORES)):
        dropped = removed.where(f"{name}_dropped").select(F.lit(in_schema).alias("schema_name"), F.col(f"{name}_table_name").alias("table_name"))
        drop_tables(spark, base_dir, dropped, removed, stores, warehouse)
    change_table(spark, base_dir, "dag_runs", remove_rows(runs.select("dag_id", "dag_run_id")), warehouse)
    for name in ("access_rules", "datasets"):
        change_table(spark, base_dir, name, remove_rows(removed.select("dataset_id")), warehouse)
    left = current_table(spark, base_dir, "table_inventory", warehouse).where(F.col("schema_name") == schema)
    if schema not in SHARED_SCHEMAS and left.isEmpty():
        drop_schema_if_empty(spark, schema)
    return removed.drop("staging_table_name", "final_table_name")

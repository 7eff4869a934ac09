"""Table-name allocation, re-staging of datasets and schema cleanup."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.functions.text import (NAME_BASE_LENGTH, NAME_SUFFIX_COUNT, NAME_SUFFIXED_BASE_LENGTH,
                                       sanitize_name)
from stagecraft.jobs.catalog import SHARED_SCHEMAS
from stagecraft.jobs.sources_jobs import decoded_csv_files
from stagecraft.sinks.catalog import drop_schema_if_empty
from stagecraft.sinks.platform import STAGING_STORES, change_table, drop_tables, platform_folder, set_columns
from stagecraft.sinks.tables import replace_datasets
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.sources.landed import csv_rows
from stagecraft.tables import read_table

# Base name used when a title gives no usable characters.
FALLBACK_BASE = "layer"
# Prefix of generated staging table names.
STAGING_PREFIX = "stg_"
STAGING_SCHEMA = "staging"

_ALLOCATED = T.StructType([T.StructField("dataset_id", T.StringType()),
                           T.StructField("schema_name", T.StringType()),
                           T.StructField("table_name", T.StringType())])


def _candidates(base):
    """The 20 candidate names of a base, in the order they are tried."""
    first = F.substring(base, 1, NAME_BASE_LENGTH)
    cut = F.substring(base, 1, NAME_SUFFIXED_BASE_LENGTH)
    suffixed = F.transform(F.sequence(F.lit(1), F.lit(NAME_SUFFIX_COUNT)),
                           lambda k: F.concat(cut, F.lit("_"), k.cast("string")))
    return F.concat(F.array(first), suffixed)


def _greedy(batches):
    """Serve datasets in order within each (schema, root) group; each takes
    its first candidate not yet taken.  Rows arrive sorted by group and order,
    so one pass over the partition suffices (groups may span batches)."""
    group, taken = None, set()
    for rows in batches:
        names = []
        for schema, root, free in zip(rows["schema_name"], rows["_root"], rows["free"]):
            if (schema, root) != group:
                group, taken = (schema, root), set()
            chosen = next((n for n in (list(free) if free is not None else []) if n not in taken), None)
            if chosen is not None:
                taken.add(chosen)
            names.append(chosen)
        yield pd.DataFrame({"dataset_id": rows["dataset_id"], "schema_name": rows["schema_name"],
                            "table_name": names})


def _first_per_base(d: DataFrame, k: int, salts: int = 32) -> DataFrame:
    """The first ``k`` datasets (by created_at, dataset_id) of each (schema,
    base), as a two-step top-k: per salted sub-group first, so a base shared
    by a huge number of datasets is cut down in parallel."""
    order = [F.col("created_at"), F.col("dataset_id")]
    salted = d.withColumn("_salt", F.pmod(F.xxhash64("dataset_id"), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("schema_name", "base", "_salt").orderBy(*order))).where(F.col("_r") <= k)
    return (first.withColumn("_r", F.row_number().over(Window.partitionBy("schema_name", "base").orderBy(*order)))
            .where(F.col("_r") <= k).drop("_salt", "_r"))


def allocate_table_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A free final table name per dataset in its organisation schema: the safe
    name of its title, with numeric suffixes on clashes; null when all 20
    candidates are taken by existing tables or earlier datasets.

    Datasets sharing a base share its 20 candidates, and a taken name is never
    freed, so only the first 20 datasets of a base can receive a name; the
    others get null without entering the sequential allocation."""
    d = read_table(spark, base_dir, "datasets")
    safe = sanitize_name(F.col("title"))
    base = F.when(safe.isNull() | (safe == ""), F.lit(FALLBACK_BASE)).otherwise(safe)
    d = d.select("dataset_id", "created_at", F.lower("organization").alias("schema_name"), base.alias("base"))
    contenders = _first_per_base(d, NAME_SUFFIX_COUNT + 1)
    cands = contenders.select("dataset_id", "schema_name",
                              F.posexplode(_candidates(F.col("base"))).alias("k", "name"))
    inv = read_table(spark, base_dir, "table_inventory").select(
        F.col("schema_name"), F.col("table_name").alias("name")).distinct()
    free = (cands.join(inv, ["schema_name", "name"], "left_anti")
            .groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("k", "name"))).alias("_free")))
    # Names that can collide share their root (the base cut for suffixes with
    # every trailing '_<1..19>' removed, also one cut after its '_'), so each (schema, root) is served alone.
    root = F.regexp_replace(F.substring("base", 1, NAME_SUFFIXED_BASE_LENGTH), r"(_(1[0-9]|[1-9])?)+\z", "")
    work = (contenders.withColumn("_root", root).join(free, "dataset_id", "left")
            .select("dataset_id", "created_at", "schema_name", "_root",
                    F.transform(F.coalesce("_free", F.array().cast("array<struct<k:int,name:string>>")),
                                lambda x: x["name"]).alias("free")))
    # Groups are bounded (at most 20 datasets per base), so many share a task:
    # co-locate each group, order it, and walk every partition once.
    named = (work.repartition("schema_name", "_root")
             .sortWithinPartitions("schema_name", "_root", "created_at", "dataset_id")
             .mapInPandas(_greedy, _ALLOCATED))
    return (d.select("dataset_id", "schema_name")
            .join(named.select("dataset_id", "table_name"), "dataset_id", "left"))


def _newest_files(spark, base_dir) -> DataFrame:
    f = read_table(spark, base_dir, "landed_files").where(F.col("http_status") == 200)
    return (f.groupBy("dataset_id").agg(F.max(F.struct("fetched_at", "file_id", "url")).alias("_n"))
            .select("dataset_id", F.col("_n.fetched_at").alias("fetched_at"), F.col("_n.file_id").alias("file_id"),
                    F.col("_n.url").alias("url")))


def restage_dataset(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Datasets pointed at their newest landed file as a new source, with a new
    staging table name and their saved transformation cleared.

    The catalog rows are updated, the previous staging tables dropped, and the
    rows of the new sources staged."""
    d = read_table(spark, base_dir, "datasets")
    j = d.join(_newest_files(spark, base_dir), "dataset_id")
    j = j.where(F.col("last_retrieval_at").isNull() | (F.col("fetched_at") > F.col("last_retrieval_at")))
    # Unique per dataset and file; checked below against existing staging names.
    fresh = F.concat(F.lit(STAGING_PREFIX), F.regexp_replace(F.lower("dataset_id"), "[^0-9a-z]", ""),
                     F.lit("_f"), F.col("file_id").cast("string"))
    j = j.withColumn("_name", fresh)
    # Taken names by their part before '_r', '_r2', '_r3' ...; the next free number follows the largest.
    taken = (read_table(spark, base_dir, "table_inventory").where(F.col("schema_name") == STAGING_SCHEMA).select("table_name")
             .union(d.where("staging_table_name IS NOT NULL").select("staging_table_name")))
    again = F.regexp_extract("table_name", "_r([0-9]{0,9})$", 1)
    number = (F.when(~F.col("table_name").rlike("_r[0-9]{0,9}$"), 0).when(again == "", 1).otherwise(again.try_cast("int")))
    taken = (taken.groupBy(F.regexp_replace("table_name", "_r[0-9]{0,9}$", "").alias("_name"))
             .agg((F.max(number) + 1).alias("_next")))
    j = j.join(taken, "_name", "left")
    name = (F.when(F.col("_next").isNull(), F.col("_name")).when(F.col("_next") == 1, F.concat("_name", F.lit("_r")))
            .otherwise(F.concat("_name", F.lit("_r"), F.col("_next").cast("string"))))
    restaged = j.select("dataset_id", F.col("url").alias("source_url"),
                        F.lit(None).cast("string").alias("transformation"),
                        F.col("staging_table_name").alias("previous_staging_table_name"),
                        name.alias("staging_table_name"), "file_id")
    root = platform_folder(spark, base_dir, warehouse)
    write_version(restaged, os.path.join(root, "restaged"))
    restaged = read_current(spark, os.path.join(root, "restaged"))
    change_table(spark, base_dir, "datasets", set_columns(
        restaged.select("dataset_id", "source_url", "transformation", "staging_table_name")), root)
    previous = restaged.select(F.lit(STAGING_SCHEMA).alias("schema_name"), F.col("previous_staging_table_name").alias("table_name"))
    drop_tables(spark, base_dir, previous, restaged, STAGING_STORES, root)
    # The new sources: rows of each re-staged dataset's newest landed file.
    files = decoded_csv_files(spark, base_dir).join(restaged.select("dataset_id", "file_id"),
                                                    ["dataset_id", "file_id"], "left_semi")
    replace_datasets(csv_rows(files.drop("fetched_at")), os.path.join(root, "staging", "landed"), replaced=restaged.select("dataset_id"))
    fresh = restaged.select(F.lit(STAGING_SCHEMA).alias("schema_name"), F.col("staging_table_name").alias("table_name"),
                            F.current_timestamp().alias("created_at"))
    change_table(spark, base_dir, "table_inventory", lambda table: table.unionByName(fresh), root)
    return restaged.drop("file_id")


def drop_empty_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop organisation schemas that hold no table any more; one row per schema tells whether it may go.

    Schemas are those of the catalog's organisations and of the store; a
    schema is dropped from the session's catalog, if it is there, when neither
    the store nor that catalog lists a table in it.  The shared schemas are
    never dropped.
    """
    inv = read_table(spark, base_dir, "table_inventory")
    tables = inv.groupBy("schema_name").agg(F.count(F.lit(1)).alias("tables"))
    orgs = (read_table(spark, base_dir, "datasets").groupBy(F.lower("organization").alias("schema_name"))
            .agg(F.count(F.lit(1)).alias("datasets")))
    j = orgs.join(tables, "schema_name", "full_outer").fillna(0, subset=["tables", "datasets"])
    droppable = (F.col("tables") == 0) & ~F.col("schema_name").isin(SHARED_SCHEMAS)
    schemas = j.select("schema_name", F.col("datasets").cast("long").alias("datasets"),
                       F.col("tables").cast("long").alias("tables"), droppable.alias("drop"))
    present = [database.name for database in spark.catalog.listDatabases()]
    for row in schemas.where(F.col("drop") & F.col("schema_name").isin(present)).collect():  # at most the catalog's own schemas
        drop_schema_if_empty(spark, row["schema_name"])
    return schemas


DROP_EMPTY_SCHEMAS_SQL = """
WITH t AS (SELECT schema_name, count(*) AS tables FROM table_inventory GROUP BY 1),
o AS (SELECT lower(organization) AS schema_name, count(*) AS datasets FROM datasets GROUP BY 1)
SELECT coalesce(o.schema_name, t.schema_name) AS schema_name, coalesce(o.datasets, 0) AS datasets,
  coalesce(t.tables, 0) AS tables,
  coalesce(t.tables, 0) = 0 AND coalesce(o.schema_name, t.schema_name) NOT IN ('staging', 'data') AS "drop"
FROM o FULL OUTER JOIN t ON o.schema_name = t.schema_name
"""

RESTAGE_DATASET_SQL = """
WITH f AS (SELECT dataset_id, arg_max({'fetched_at': fetched_at, 'file_id': file_id, 'url': url}, (fetched_at, file_id)) AS n
           FROM landed_files WHERE http_status = 200 GROUP BY dataset_id),
taken AS (SELECT regexp_replace(t, '_r[0-9]*$', '') AS nm,
            max(CASE WHEN NOT regexp_matches(t, '_r[0-9]*$') THEN 0
                ELSE coalesce(TRY_CAST(regexp_extract(t, '_r([0-9]*)$', 1) AS INTEGER), 1) END) + 1 AS next
          FROM (SELECT table_name AS t FROM table_inventory WHERE schema_name = 'staging'
                UNION ALL SELECT staging_table_name FROM datasets WHERE staging_table_name IS NOT NULL) GROUP BY 1),
j AS (SELECT d.dataset_id, d.staging_table_name, f.n.url AS url,
        'stg_' || regexp_replace(lower(d.dataset_id), '[^0-9a-z]', '', 'g') || '_f' || CAST(f.n.file_id AS VARCHAR) AS nm
      FROM datasets d JOIN f USING (dataset_id)
      WHERE d.last_retrieval_at IS NULL OR f.n.fetched_at > d.last_retrieval_at)
SELECT dataset_id, url AS source_url, CAST(NULL AS VARCHAR) AS transformation, staging_table_name AS previous_staging_table_name,
  CASE WHEN next IS NULL THEN nm WHEN next = 1 THEN nm || '_r' ELSE nm || '_r' || next END AS staging_table_name
FROM j LEFT JOIN taken USING (nm)
"""

"""Jobs over landed downloads, feature-service pages and advertised layers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions.urls import download_file_name, download_file_type, fetch_error_kind
from stagecraft.jobs.catalog import staging_source_route
from stagecraft.plans import staging_runs
from stagecraft.session import default_output
from stagecraft.sinks.platform import platform_folder
from stagecraft.sinks.tables import replace_datasets
from stagecraft.sources import feature_pages as fp
from stagecraft.sources.landed import CSV_COLUMNS, body_encoding, csv_rows, decode_body, detect_encoding
from stagecraft.sources.records import READERS, RECORDS, read_records
from stagecraft.tables import read_table

OK_STATUS = 200


def _landed(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def detect_file_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text encoding of each landed download, from a fixed-size sample of its bytes."""
    f = _landed(spark, base_dir).where(F.length("body") > 0)
    enc = detect_encoding(F.col("body"))
    return f.select("file_id", enc.alias("encoding"), enc.isin("utf-8-sig", "utf-16").alias("has_bom"))


def decoded_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful landed downloads with their text decoded by their own encoding."""
    f = _landed(spark, base_dir).where((F.col("http_status") == OK_STATUS) & (F.length("body") > 0))
    f = f.withColumn("_enc", body_encoding(F.col("body")))
    return f.select("file_id", "dataset_id", "fetched_at",
                    F.when(F.col("_enc") == "utf-8-sig", F.lit("utf-8")).otherwise(F.col("_enc")).alias("encoding"),
                    decode_body(F.col("body"), F.col("_enc")).alias("text"))


def stage_landed_csv(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every successful landed CSV staged as raw text rows (no type inference),
    each dataset's staging replaced whole; the rows of this run are read back."""
    path = warehouse or default_output(spark, "landed_csv_staging", base_dir)
    rows = csv_rows(decoded_csv_files(spark, base_dir).drop("fetched_at"))
    return replace_datasets(rows, path).select("file_id", "dataset_id", "line_no", "encoding", *CSV_COLUMNS)


def refresh_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that each dataset's latest refresh added or removed: its two newest CSV downloads compared as
    bags of records, whatever the order, encoding and separator of their lines."""
    files = decoded_csv_files(spark, base_dir)
    # Only ids and times are ranked; the texts of the two newest files then meet their side of the comparison.
    newest = Window.partitionBy("dataset_id").orderBy(F.desc("fetched_at"), F.desc("file_id"))
    sides = (_landed(spark, base_dir).where((F.col("http_status") == OK_STATUS) & (F.length("body") > 0))
             .select("dataset_id", "file_id", "fetched_at")
             .withColumn("place", F.row_number().over(newest)).where("place <= 2")
             .withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("dataset_id"))).where("files = 2")
             .select("file_id", F.when(F.col("place") == 1, 1).otherwise(-1).alias("side")))
    records = csv_rows(files.join(sides, "file_id").select("dataset_id", "side", "text"))
    changed = records.groupBy("dataset_id", *CSV_COLUMNS).agg(F.sum("side").alias("more")).where("more <> 0")
    return changed.select("dataset_id", F.when(F.col("more") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                          *CSV_COLUMNS, F.abs("more").alias("copies"))


def url_download_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source file name and file type of each landed download, from its headers and URL."""
    f = _landed(spark, base_dir)
    return f.select("file_id", download_file_name(F.col("content_disposition"), F.col("url")).alias("file_name"),
                    download_file_type(F.col("content_type"), F.col("url")).alias("file_type"))


def classify_fetch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed fetches classified into user-facing error kinds."""
    f = _landed(spark, base_dir).where(F.col("error_text").isNotNull())
    return f.select("file_id", fetch_error_kind(F.col("error_text")).alias("error_kind"))


CLASSIFY_FETCH_ERRORS_SQL = """
SELECT file_id, CASE WHEN contains(error_text, '530') OR contains(error_text, 'Login incorrect') THEN 'auth'
  WHEN contains(error_text, '550') OR contains(error_text, 'No such file') THEN 'not_found'
  WHEN contains(lower(error_text), 'timed out') OR contains(lower(error_text), 'timeout') THEN 'timeout'
  WHEN contains(error_text, 'Connection refused') THEN 'refused' ELSE 'other' END AS error_kind
FROM landed_files WHERE error_text IS NOT NULL
"""


def choose_wfs_json_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON output format to request for each advertised layer, by preference."""
    layers = read_table(spark, base_dir, "ogc_layers")
    return layers.select("service_url", "layer", fp.json_format(F.col("output_formats")).alias("json_format"))


CHOOSE_WFS_JSON_FORMAT_SQL = """
WITH a AS (SELECT service_url, layer, list_transform(list_filter(output_formats, lambda v: v IS NOT NULL), lambda v: lower(trim(v))) AS f FROM ogc_layers)
SELECT service_url, layer, CASE WHEN list_contains(f, 'application/json') THEN 'application/json'
  WHEN list_contains(f, 'application/geo+json') THEN 'application/geo+json' WHEN list_contains(f, 'json') THEN 'json'
  WHEN list_contains(f, 'geojson') THEN 'geojson' END AS json_format FROM a
"""


def wfs_page_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paged GetFeature request URLs fetching every feature of each WFS layer."""
    return fp.wfs_page_urls(read_table(spark, base_dir, "ogc_layers"))


def stage_feature_pages(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Features of landed feature-service pages, one row per feature, written
    as a new staging table of this run, so layers that are gone don't linger, and read back."""
    path = os.path.join(warehouse or default_output(spark, "feature_staging", base_dir), uuid.uuid4().hex)
    rows = fp.feature_rows(read_table(spark, base_dir, "feature_pages"))
    rows.hint("rebalance", "service_url", "layer").write.parquet(path)
    return spark.read.parquet(path).select(
        "service_url", "layer", "start_index", "feature_index", "feature_id", "geometry_type",
        "x", "y", "prop_id", "nom", "classe", "hauteur")


def refused_feature_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layers refused because one of their pages does not parse."""
    return fp.refused_layers(read_table(spark, base_dir, "feature_pages"))


def stage_landed_downloads(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage every successful landed download into its dataset's staging table by its file type (from its
    headers and URL), and return one status row per file with the rows written.

    CSV fields and fields of the same names fill the columns of their names; GeoJSON, GeoPackage, Parquet and
    zipped shapefiles keep all fields in ``attributes`` and their geometry as WKT or hex WKB.  A file that gives no
    row is 'unreadable'.
    """
    path = warehouse or default_output(spark, "download_staging", base_dir)
    f = _landed(spark, base_dir).where((F.col("http_status") == OK_STATUS) & (F.length("body") > 0))
    f = f.withColumn("file_type", download_file_type(F.col("content_type"), F.col("url")))
    csv = csv_rows(f.where(F.col("file_type") == "csv").select(
        "file_id", "dataset_id", decode_body(F.col("body"), body_encoding(F.col("body"))).alias("text")))
    others = [kind for kind in READERS if kind != "csv"]
    records = (f.where(F.col("file_type").isin(others)).select("file_id", "dataset_id", "file_type", "body")
               .mapInPandas(read_records, RECORDS).where("line_no > 0").drop("problem"))
    named = records.select("*", *[F.col("attributes")[c].alias(c) for c in CSV_COLUMNS])
    written = replace_datasets(csv.unionByName(named, allowMissingColumns=True), path)
    j = f.select("file_id", "dataset_id", "file_type").join(
        written.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")), "file_id", "left")
    status = (F.when(F.col("file_type").isNull(), F.lit("unknown_type"))
              .when(F.col("rows").isNull(), F.lit("unreadable"))
              .otherwise(F.lit("staged")))
    return j.select("file_id", "dataset_id", "file_type", status.alias("status"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def run_staging(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage every dataset from its source, and the outcome of each run; the stored staged rows stand in for the
    source tables of databases."""
    tables = {name: read_table(spark, base_dir, name) for name in ("datasets", "source_downloads", "feature_pages", "staged_rows")}
    return staging_runs.run_staging(spark, tables["datasets"], staging_source_route(spark, base_dir), tables["source_downloads"],
                                    tables["feature_pages"], tables["staged_rows"], platform_folder(spark, base_dir, warehouse))


WFS_PAGE_PLAN_SQL = """
WITH p AS (SELECT service_url, layer, page_size, unnest(range(0, feature_count, page_size)) AS start_index
           FROM ogc_layers WHERE protocol = 'WFS' AND feature_count > 0 AND page_size > 0)
SELECT service_url, layer, CAST(start_index AS BIGINT) AS start_index,
  split_part(service_url, '?', 1) || '?SERVICE=WFS&VERSION=2.0.0&REQUEST=GetFeature&TYPENAMES='
  || replace(url_encode(layer), '%20', '+') || '&OUTPUTFORMAT=application%2Fjson&startIndex='
  || CAST(start_index AS VARCHAR) || '&count=' || CAST(page_size AS VARCHAR) AS url
FROM p
"""

_EXT_TYPES_SQL = ("CASE {e} WHEN 'csv' THEN 'csv' WHEN 'geojson' THEN 'geojson' WHEN 'json' THEN 'json' "
                  "WHEN 'shp' THEN 'shapefile' WHEN 'gpkg' THEN 'gpkg' WHEN 'parquet' THEN 'parquet' "
                  "WHEN 'geoparquet' THEN 'parquet' WHEN 'zip' THEN 'zip' END")
_STARRED = "'filename*=UTF-8'''''"
URL_DOWNLOAD_METADATA_SQL = f"""
WITH f AS (SELECT file_id, content_disposition AS cd, content_type AS ct,
             regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS path FROM landed_files),
g AS (SELECT *, string_split(path, '/')[-1] AS seg,
        CASE WHEN instr(cd, 'filename=') > 0 THEN substr(cd, instr(cd, 'filename=') + 9)
             WHEN instr(cd, {_STARRED}) > 0 THEN substr(cd, instr(cd, {_STARRED}) + 17) END AS raw
      FROM f)
SELECT file_id,
  coalesce(regexp_replace(regexp_replace(raw, '^"+|"+$', '', 'g'), '\\.[^.]*$', ''),
           nullif(regexp_replace(seg, '\\.[^.]*$', ''), '')) AS file_name,
  coalesce(CASE lower(trim(split_part(ct, ';', 1)))
             WHEN 'application/json' THEN 'geojson' WHEN 'application/geo+json' THEN 'geojson'
             WHEN 'application/vnd.geo+json' THEN 'geojson' WHEN 'text/csv' THEN 'csv' WHEN 'application/csv' THEN 'csv'
             WHEN 'application/geopackage+sqlite3' THEN 'gpkg' WHEN 'application/x-sqlite3' THEN 'gpkg'
             WHEN 'application/vnd.apache.parquet' THEN 'parquet' WHEN 'application/x-parquet' THEN 'parquet'
             WHEN 'application/parquet' THEN 'parquet' END,
           CASE WHEN contains(ct, 'application/zip') THEN 'shapefile' END,
           CASE WHEN contains(seg, '.') THEN {_EXT_TYPES_SQL.format(e="lower(string_split(seg, '.')[-1])")} END) AS file_type
FROM g
"""


_PAGES_SQL = """
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM feature_pages),
lay AS (SELECT service_url, layer, bool_and(ok) AS all_ok,
          min(start_index) FILTER (WHERE ok AND json_array_length(CASE WHEN ok THEN body END, '$.features') = 0) AS end_at
        FROM p GROUP BY service_url, layer)
"""
REFUSED_FEATURE_LAYERS_SQL = f"WITH {_PAGES_SQL} SELECT service_url, layer FROM lay WHERE NOT all_ok"
STAGE_FEATURE_PAGES_SQL = f"""
WITH {_PAGES_SQL},
f AS (SELECT p.service_url, p.layer, p.start_index, CAST(e.key AS INTEGER) AS feature_index, e.value AS v
      FROM p JOIN lay USING (service_url, layer), json_each(CASE WHEN p.ok THEN p.body END, '$.features') e
      WHERE lay.all_ok AND (lay.end_at IS NULL OR p.start_index < lay.end_at))
SELECT service_url, layer, start_index, feature_index,
  json_extract_string(v, '$.id') AS feature_id,
  json_extract_string(v, '$.geometry.type') AS geometry_type,
  CASE WHEN json_extract_string(v, '$.geometry.type') = 'Point' THEN CAST(json_extract(v, '$.geometry.coordinates[0]') AS DOUBLE) END AS x,
  CASE WHEN json_extract_string(v, '$.geometry.type') = 'Point' THEN CAST(json_extract(v, '$.geometry.coordinates[1]') AS DOUBLE) END AS y,
  CAST(json_extract(v, '$.properties.id') AS BIGINT) AS prop_id,
  json_extract_string(v, '$.properties.nom') AS nom,
  json_extract_string(v, '$.properties.classe') AS classe,
  CAST(json_extract(v, '$.properties.hauteur') AS DOUBLE) AS hauteur
FROM f
"""

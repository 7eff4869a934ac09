"""Jobs over the dataset catalog alone: titles, file names, identifiers,
source URIs, schedules and saved column configurations.

All are single narrow projections of ``datasets`` except the organisation
count, which pre-aggregates per organisation before joining back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import text as tx
from stagecraft.functions.config import (config_parses, configured_srid, first_name_problem, has_xy, non_empty,
                                         output_name, parse_config)
from stagecraft.functions.schedule import PRESET_CRONS, last_fire, preset_of, utc_literal
from stagecraft.operators.joins import bounded_broadcast
from stagecraft.tables import GEOMETRY_COLUMN, OWN_COLUMN_LABELS, OWN_COLUMNS, read_table

# Public base URL of the map server in front of published layers.
PUBLIC_MAP_SERVER = "https://maps.example.test/geoserver"
# Schemas shared by all organisations, never dropped.
SHARED_SCHEMAS = ["staging", "data"]
# Source types the staging flow can read.
STAGING_ROUTES = ["file", "url", "ftp", "database", "api"]


def datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "datasets")


def normalize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles trimmed for publication, with a fixed fallback for blank ones."""
    return datasets(spark, base_dir).select("dataset_id", tx.clean_title(F.col("title")).alias("clean_title"))


NORMALIZE_TITLES_SQL = """
SELECT dataset_id, CASE WHEN title IS NULL OR regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '' THEN 'No title'
  ELSE regexp_replace(title, '^\\s+|\\s+$', '', 'g') END AS clean_title FROM datasets
"""


def dataset_title_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display title from the title or, failing that, from the source."""
    d = datasets(spark, base_dir)
    return d.select("dataset_id", tx.display_title(F.col("title"), F.col("source_file_name"),
                                                   F.col("source_import_type"), F.col("source_url"),
                                                   F.col("source_layer")).alias("display_title"))


_STEM_SQL = "regexp_replace(source_file_name, '^(.+)\\.[^.]*$', '\\1', 's')"
DATASET_TITLE_FALLBACK_SQL = f"""
SELECT dataset_id, coalesce(
  nullif(title, ''),
  nullif({_STEM_SQL}, ''),
  CASE WHEN source_import_type = 'database' AND source_url IS NOT NULL THEN nullif(string_split(source_url, '/')[-1], '') END,
  CASE WHEN source_import_type = 'api' THEN nullif(source_layer, '') END,
  '') AS display_title
FROM datasets
"""


def strip_file_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display stems of source file names (last extension removed)."""
    d = datasets(spark, base_dir).where(F.col("source_file_name").isNotNull())
    return d.select("dataset_id", tx.strip_extension(F.col("source_file_name")).alias("stem"))


STRIP_FILE_EXTENSION_SQL = f"SELECT dataset_id, {_STEM_SQL} AS stem FROM datasets WHERE source_file_name IS NOT NULL"


def file_type_from_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supported file type of each source file name by its extension."""
    d = datasets(spark, base_dir).where(F.col("source_file_name").isNotNull())
    ext = tx.file_extension(F.col("source_file_name"))
    return d.select("dataset_id", ext.alias("extension"), tx.file_type_of_extension(ext).alias("file_type"))


_EXT_SQL = "CASE WHEN contains(source_file_name, '.') THEN lower(string_split(source_file_name, '.')[-1]) END"
_FILE_TYPE_SQL = ("CASE {e} WHEN 'csv' THEN 'csv' WHEN 'geojson' THEN 'geojson' WHEN 'json' THEN 'json' "
                  "WHEN 'shp' THEN 'shapefile' WHEN 'gpkg' THEN 'gpkg' WHEN 'parquet' THEN 'parquet' "
                  "WHEN 'geoparquet' THEN 'parquet' WHEN 'zip' THEN 'zip' END")
FILE_TYPE_FROM_EXTENSION_SQL = f"""
SELECT dataset_id, {_EXT_SQL} AS extension, {_FILE_TYPE_SQL.format(e=_EXT_SQL)} AS file_type
FROM datasets WHERE source_file_name IS NOT NULL
"""


def split_workspace_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published identifiers split at the first ':' into workspace and layer."""
    d = datasets(spark, base_dir).where(F.col("data_id").isNotNull())
    has = F.col("data_id").contains(":")
    return d.select("dataset_id",
                    F.when(has, F.substring_index("data_id", ":", 1)).alias("workspace"),
                    F.when(has, F.substr(F.col("data_id"), F.instr("data_id", ":") + 1)).alias("layer"))


SPLIT_WORKSPACE_LAYER_SQL = """
SELECT dataset_id,
  CASE WHEN contains(data_id, ':') THEN substr(data_id, 1, instr(data_id, ':') - 1) END AS workspace,
  CASE WHEN contains(data_id, ':') THEN substr(data_id, instr(data_id, ':') + 1) END AS layer
FROM datasets WHERE data_id IS NOT NULL
"""


def _is_geographic(cfg, parses):
    xy = parses & has_xy(cfg)
    geom_excluded = parses & F.coalesce(
        F.exists(cfg["columns"], lambda e: (e["original_name"] == GEOMETRY_COLUMN)
                 & F.coalesce(e["excluded"], F.lit(False))), F.lit(False))
    return xy, geom_excluded, xy | ~geom_excluded


def is_geographic_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each dataset's final table will be geographic (X/Y configured,
    or the staging geometry not excluded)."""
    d = datasets(spark, base_dir)
    cfg = parse_config(F.col("transformation"))
    xy, gx, geo_flag = _is_geographic(cfg, config_parses(F.col("transformation")))
    return d.select("dataset_id", xy.alias("xy"), gx.alias("geom_excluded"), geo_flag.alias("is_geographic"))


def service_urls(workspace: Column, layer: Column, geographic: Column, public_base: str) -> tuple[Column, Column, Column, Column]:
    """Qualified name of a layer and its OGC features, WFS and WMS addresses, the last two for geographic layers only."""
    name = F.concat(workspace, F.lit(":"), layer)

    def service(kind: str) -> Column:
        return F.when(geographic, F.concat(F.lit(public_base + "/"), workspace, F.lit(f"/{kind}")))

    return name, F.concat(F.lit(public_base + "/ogc/features/v1/collections/"), name, F.lit("?f=json")), service("wfs"), service("wms")


def layer_service_urls(spark: SparkSession, base_dir: str, public_base: str = PUBLIC_MAP_SERVER) -> DataFrame:
    """Public service URLs of each published layer; map and feature services
    only for geographic data."""
    d = datasets(spark, base_dir).where(F.col("data_id").contains(":"))
    cfg = parse_config(F.col("transformation"))
    _, _, geo_flag = _is_geographic(cfg, config_parses(F.col("transformation")))
    w = F.substring_index("data_id", ":", 1)
    t = F.substr(F.col("data_id"), F.instr("data_id", ":") + 1)
    name, ogcfeatures, wfs, wms = service_urls(w, t, geo_flag, public_base)
    return d.select("dataset_id", name.alias("qualified_name"), ogcfeatures.alias("ogcfeatures"), wfs.alias("wfs"), wms.alias("wms"))


def parse_db_source_uri(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database source URIs 'db://key/schema/table' split into their parts."""
    pattern = r"(?s)^db://([^/]+)/([^/]+)/(.+)\z"
    d = datasets(spark, base_dir).where(F.col("source_import_type") == "database")
    ok = F.coalesce(F.col("source_url").rlike(pattern), F.lit(False))

    def part(i):
        return F.when(ok, F.regexp_extract("source_url", pattern, i))

    return d.select("dataset_id", ok.alias("ok"), part(1).alias("db_key"),
                    part(2).alias("schema_name"), part(3).alias("table_name"))


PARSE_DB_SOURCE_URI_SQL = """
WITH d AS (SELECT dataset_id, source_url,
  coalesce(regexp_matches(source_url, '^db://([^/]+)/([^/]+)/(.+)$', 's'), false) AS ok
  FROM datasets WHERE source_import_type = 'database')
SELECT dataset_id, ok,
  CASE WHEN ok THEN regexp_extract(source_url, '^db://([^/]+)/([^/]+)/(.+)$', 1, 's') END AS db_key,
  CASE WHEN ok THEN regexp_extract(source_url, '^db://([^/]+)/([^/]+)/(.+)$', 2, 's') END AS schema_name,
  CASE WHEN ok THEN regexp_extract(source_url, '^db://([^/]+)/([^/]+)/(.+)$', 3, 's') END AS table_name
FROM d
"""


def oapif_root_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """OGC API Features source URLs reduced to the service root."""
    d = datasets(spark, base_dir).where((F.col("source_protocol") == "OAPIF") & F.col("source_url").isNotNull())
    trimmed = F.regexp_replace("source_url", r"/+\z", "")
    root = F.regexp_replace(trimmed, r"(?s)^(.*?)/collections(?:/.*)?\z", "$1")
    return d.select("dataset_id", root.alias("root_url"))


OAPIF_ROOT_URL_SQL = """
SELECT dataset_id,
  regexp_replace(regexp_replace(source_url, '/+$', ''), '^(.*?)/collections(/.*)?$', '\\1', 's') AS root_url
FROM datasets WHERE source_protocol = 'OAPIF' AND source_url IS NOT NULL
"""


def recurrence_cron_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cron schedules mapped to the six recurrence presets, or null."""
    d = datasets(spark, base_dir).where(F.col("schedule").isNotNull())
    return d.select("dataset_id", "schedule", preset_of(F.col("schedule")).alias("preset"))


RECURRENCE_CRON_MAP_SQL = """
SELECT dataset_id, schedule, CASE schedule WHEN '* * * * *' THEN 'EVERY_MINUTE' WHEN '0 * * * *' THEN 'EVERY_HOUR'
  WHEN '0 4 * * *' THEN 'EVERY_DAY' WHEN '0 4 * * 1' THEN 'EVERY_WEEK' WHEN '0 4 1 * *' THEN 'EVERY_MONTH'
  WHEN '0 4 1 1 *' THEN 'EVERY_YEAR' END AS preset
FROM datasets WHERE schedule IS NOT NULL
"""


def scheduled_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets with a non-empty schedule, with the schema their refresh writes to."""
    d = datasets(spark, base_dir).where(F.col("schedule").isNotNull() & (F.col("schedule") != ""))
    return d.select("dataset_id", "schedule", "source_import_type", "source_url",
                    F.lower("organization").alias("target_schema"))


SCHEDULED_DATASETS_SQL = """
SELECT dataset_id, schedule, source_import_type, source_url, lower(organization) AS target_schema
FROM datasets WHERE schedule IS NOT NULL AND schedule <> ''
"""

# Time at which the due-dataset report is evaluated unless another is given.
DEFAULT_DUE_TIME = dt.datetime(2026, 12, 31, 6, 0, 0)


def due_datasets(spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_DUE_TIME) -> DataFrame:
    """Datasets whose preset schedule fired since their last retrieval, at time ``at`` (UTC)."""
    d = datasets(spark, base_dir).where(F.col("schedule").isin(list(PRESET_CRONS)))
    fire = last_fire(F.col("schedule"), utc_literal(at))
    return d.select("dataset_id", "schedule", fire.alias("last_fire"),
                    (F.col("last_retrieval_at").isNull() | (F.col("last_retrieval_at") < fire)).alias("due"))


def validate_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging and final table names checked against the identifier rules."""
    d = datasets(spark, base_dir)
    staging = d.select("dataset_id", F.lit("staging").alias("kind"), F.col("staging_table_name").alias("name"))
    final = (d.where(F.col("final_table_name").isNotNull())
             .select("dataset_id", F.lit("final").alias("kind"), F.col("final_table_name").alias("name")))
    both = staging.unionByName(final)
    reason = tx.identifier_problem(F.col("name"))
    return both.select("dataset_id", "kind", "name", reason.isNull().alias("valid"), reason.alias("reason"))


VALIDATE_IDENTIFIERS_SQL = """
WITH n AS (
  SELECT dataset_id, 'staging' AS kind, staging_table_name AS name FROM datasets
  UNION ALL SELECT dataset_id, 'final', final_table_name FROM datasets WHERE final_table_name IS NOT NULL),
r AS (SELECT *, CASE WHEN regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
    WHEN NOT regexp_matches(name, '^[a-z][a-z0-9_]*\\n?$') THEN 'pattern'
    WHEN length(name) > 63 THEN 'too_long' END AS reason FROM n)
SELECT dataset_id, kind, name, reason IS NULL AS valid, reason FROM r
"""


def sanitize_layer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe lower-case table names derived from dataset titles."""
    d = datasets(spark, base_dir).where(F.col("title").isNotNull())
    return d.select("dataset_id", tx.sanitize_name(F.col("title")).alias("safe_name"))


def resolve_dataset_crs(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRS of each dataset by precedence (configured, else default); a forced
    CRS relabels coordinates, it never moves them."""
    d = datasets(spark, base_dir)
    parses = config_parses(F.col("transformation"))
    cfg = parse_config(F.col("transformation"))
    fp = cfg["force_projection"]
    t = fp["type"]
    configured = parses & non_empty(t)
    srid = (F.when(configured & t.rlike(r"^EPSG:[0-9]+\z"), configured_srid(cfg))
            .when(configured, F.lit(None).cast("int"))
            .otherwise(F.lit(4326)))
    source = (F.when(configured & t.rlike(r"^EPSG:[0-9]+\z"), F.lit("configured"))
              .when(configured, F.lit("invalid")).otherwise(F.lit("default")))
    xs, ys = F.coalesce(non_empty(fp["x_column"]), F.lit(False)), F.coalesce(non_empty(fp["y_column"]), F.lit(False))
    xy = (F.when(~parses, F.lit("none")).when(xs & ys, F.lit("both"))
          .when(~xs & ~ys, F.lit("none")).otherwise(F.lit("invalid")))
    return d.select("dataset_id", srid.cast("int").alias("srid"), source.alias("crs_source"), xy.alias("xy_config"))


def _default_entries():
    return F.array(*[F.struct(F.lit(c).alias("original_name"), F.lit(None).cast("string").alias("new_name"))
                     for c in OWN_COLUMNS])


def select_configured_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset, the staging columns its configuration keeps, in order, with
    their output names."""
    d = datasets(spark, base_dir)
    cfg = parse_config(F.col("transformation"))
    cols = cfg["columns"]
    use_default = cols.isNull() | (F.size(cols) == 0)
    kept = F.transform(
        F.filter(cols, lambda e: ~F.coalesce(e["excluded"], F.lit(False)) & e["original_name"].isin(OWN_COLUMNS)),
        lambda e: F.struct(e["original_name"].alias("original_name"), e["new_name"].alias("new_name")))
    entries = F.when(use_default, _default_entries()).otherwise(kept)
    return (d.select("dataset_id", F.posexplode(entries).alias("pos", "e"))
            .select("dataset_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("e.original_name").alias("source_column"),
                    output_name(F.col("e")).alias("output_column")))


def final_table_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and user-facing types each dataset's final table will have: the
    kept columns in order under their output names, typed by their cast (a
    cast that cannot be done keeps the column's own type), then the point
    coordinates when X/Y are configured and the SRID column."""
    d = datasets(spark, base_dir)
    cfg = parse_config(F.col("transformation"))
    cols = cfg["columns"]
    use_default = cols.isNull() | (F.size(cols) == 0)
    labels = F.create_map(*[F.lit(x) for kv in OWN_COLUMN_LABELS.items() for x in kv])

    def typed(e):
        label = F.try_element_at(labels, e["original_name"])
        # Only a date cast of a numeric column cannot be done.
        possible = e["cast_type"].isin("boolean", "numeric", "text", "date") & \
            ~((label == "numeric") & (e["cast_type"] == "date"))
        return F.struct(output_name(e).alias("column_name"),
                        F.when(possible, e["cast_type"]).otherwise(label).alias("type_label"))

    kept = F.transform(F.filter(cols, lambda e: ~F.coalesce(e["excluded"], F.lit(False))
                                & e["original_name"].isin(OWN_COLUMNS)), typed)
    default = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(OWN_COLUMN_LABELS[c]).alias("type_label"))
                        for c in OWN_COLUMNS])
    point = F.array(F.struct(F.lit("geom_x").alias("column_name"), F.lit("numeric").alias("type_label")),
                    F.struct(F.lit("geom_y").alias("column_name"), F.lit("numeric").alias("type_label")))
    srid = F.array(F.struct(F.lit("geom_srid").alias("column_name"), F.lit("numeric").alias("type_label")))
    xy = config_parses(F.col("transformation")) & has_xy(cfg)
    no_points = F.array().cast("array<struct<column_name:string,type_label:string>>")
    base = F.when(use_default, default).otherwise(kept)
    # A configuration that keeps no column gives no final table at all.
    entries = F.when(F.size(base) == 0, base).otherwise(
        F.concat(base, F.when(xy, point).otherwise(no_points), srid))
    return (d.select("dataset_id", F.posexplode(entries).alias("pos", "e"))
            .select("dataset_id", (F.col("pos") + 1).cast("int").alias("position"), "e.column_name", "e.type_label"))


def validate_column_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """First empty or repeated output name of each saved configuration."""
    d = datasets(spark, base_dir)
    cfg = parse_config(F.col("transformation"))
    d = d.select("dataset_id", cfg["columns"].alias("cols")).where(F.col("cols").isNotNull() & (F.size("cols") > 0))
    first = first_name_problem(F.col("cols"))
    return d.select("dataset_id", first.isNull().alias("valid"),
                    first["kind"].alias("error_kind"), first["name"].alias("error_name"))


def config_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved column configuration laid over the live staging schema, so the
    editor shows current types; unusable configurations give the live schema."""
    d = datasets(spark, base_dir)
    cfg = parse_config(F.col("transformation"))
    cols = cfg["columns"]
    labels = F.create_map(*[F.lit(x) for kv in OWN_COLUMN_LABELS.items() for x in kv])
    well_formed = F.forall(cols, lambda e: e.isNotNull() & e["original_name"].isNotNull())
    usable = cols.isNotNull() & (F.size(cols) > 0) & F.coalesce(well_formed, F.lit(False))
    saved = F.transform(cols, lambda e: F.struct(
        e["original_name"].alias("original_name"),
        F.coalesce(F.try_element_at(labels, e["original_name"]), e["original_type"]).alias("original_type"),
        e["new_name"].alias("new_name"),
        F.coalesce(e["excluded"], F.lit(False)).alias("excluded"),
        e["cast_type"].alias("cast_type"),
        e["filter"]["operator"].alias("filter_operator"),
        e["filter"]["value"].alias("filter_value"),
    ))
    live = F.array(*[F.struct(
        F.lit(c).alias("original_name"), F.lit(OWN_COLUMN_LABELS[c]).alias("original_type"),
        F.lit(None).cast("string").alias("new_name"), F.lit(False).alias("excluded"),
        F.lit(None).cast("string").alias("cast_type"), F.lit(None).cast("string").alias("filter_operator"),
        F.lit(None).cast("string").alias("filter_value")) for c in OWN_COLUMNS])
    entries = F.when(usable, saved).otherwise(live)
    return (d.select("dataset_id", F.posexplode(entries).alias("pos", "e"))
            .select("dataset_id", (F.col("pos") + 1).cast("int").alias("position"), "e.*"))


def last_dataset_of_org(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets that are the last of their organisation, and whether the
    organisation schema may then be dropped (shared schemas never)."""
    d = datasets(spark, base_dir).select("dataset_id", "organization")
    # One row per organisation: pre-aggregated, then joined back by key.
    per_org = d.groupBy("organization").agg(F.count(F.lit(1)).alias("org_datasets"))
    out = d.join(bounded_broadcast(per_org), "organization", "left")
    schema = F.lower("organization")
    is_last = F.col("org_datasets") == 1
    return out.select("dataset_id", "organization", "org_datasets", is_last.alias("is_last"),
                      schema.alias("schema_name"), (is_last & ~schema.isin(SHARED_SCHEMAS)).alias("schema_droppable"))


LAST_DATASET_OF_ORG_SQL = """
WITH o AS (SELECT organization, count(*) AS org_datasets FROM datasets GROUP BY organization)
SELECT d.dataset_id, d.organization, o.org_datasets, o.org_datasets = 1 AS is_last, lower(d.organization) AS schema_name,
  (o.org_datasets = 1 AND lower(d.organization) NOT IN ('staging', 'data')) AS schema_droppable
FROM datasets d JOIN o USING (organization)
"""


def staging_source_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging reader each source calls for, or 'error' for sources the
    staging flow cannot handle."""
    d = datasets(spark, base_dir)
    st = F.col("source_import_type")
    route = F.when(st.isin(STAGING_ROUTES), st).otherwise(F.lit("error"))
    by_name = tx.file_type_of_extension(tx.file_extension(F.col("source_file_name")))
    file_type = F.when(route.isin("file", "url", "ftp"), F.coalesce(F.col("source_file_type"), by_name))
    return d.select("dataset_id", route.alias("route"), file_type.alias("file_type"))


STAGING_SOURCE_ROUTE_SQL = f"""
SELECT dataset_id,
  CASE WHEN source_import_type IN ('file','url','ftp','database','api') THEN source_import_type ELSE 'error' END AS route,
  CASE WHEN source_import_type IN ('file','url','ftp') THEN coalesce(source_file_type, {_FILE_TYPE_SQL.format(e=_EXT_SQL)}) END AS file_type
FROM datasets
"""


# --- reference SQL over the JSON configuration (DuckDB) --------------------------
_PARSES_SQL = ("coalesce(CASE WHEN json_valid(transformation) THEN json_type(transformation) = 'OBJECT' END, false)")
_CFG_SQL = f"CASE WHEN {_PARSES_SQL} THEN transformation END"
_XY_SQL = (f"coalesce({_PARSES_SQL} AND coalesce(json_extract_string({_CFG_SQL}, '$.force_projection.x_column'), '') <> '' "
           f"AND coalesce(json_extract_string({_CFG_SQL}, '$.force_projection.y_column'), '') <> '', false)")
_GEOM_EXCLUDED_SQL = (f"coalesce({_PARSES_SQL} AND EXISTS (SELECT 1 FROM json_each({_CFG_SQL}, '$.columns') e "
                      "WHERE json_extract_string(e.value, '$.original_name') = 'geom_text' "
                      "AND coalesce(TRY_CAST(json_extract(e.value, '$.excluded') AS BOOLEAN), false)), false)")
IS_GEOGRAPHIC_FLAG_SQL = f"""
SELECT dataset_id, {_XY_SQL} AS xy, {_GEOM_EXCLUDED_SQL} AS geom_excluded, {_XY_SQL} OR NOT {_GEOM_EXCLUDED_SQL} AS is_geographic
FROM datasets
"""

LAYER_SERVICE_URLS_SQL = f"""
WITH d AS (SELECT dataset_id, split_part(data_id, ':', 1) AS w, substr(data_id, instr(data_id, ':') + 1) AS t,
             {_XY_SQL} OR NOT {_GEOM_EXCLUDED_SQL} AS g FROM datasets WHERE contains(data_id, ':'))
SELECT dataset_id, w || ':' || t AS qualified_name,
  '{PUBLIC_MAP_SERVER}/ogc/features/v1/collections/' || w || ':' || t || '?f=json' AS ogcfeatures,
  CASE WHEN g THEN '{PUBLIC_MAP_SERVER}/' || w || '/wfs' END AS wfs,
  CASE WHEN g THEN '{PUBLIC_MAP_SERVER}/' || w || '/wms' END AS wms
FROM d
"""

_TYPE_SQL = f"json_extract_string({_CFG_SQL}, '$.force_projection.type')"
RESOLVE_DATASET_CRS_SQL = f"""
WITH d AS (SELECT dataset_id, {_PARSES_SQL} AS p, {_TYPE_SQL} AS ty,
  coalesce(json_extract_string({_CFG_SQL}, '$.force_projection.x_column'), '') <> '' AS xs,
  coalesce(json_extract_string({_CFG_SQL}, '$.force_projection.y_column'), '') <> '' AS ys FROM datasets)
SELECT dataset_id,
  CAST(CASE WHEN p AND coalesce(ty, '') <> '' THEN CASE WHEN regexp_matches(ty, '^EPSG:[0-9]+$') THEN CAST(substr(ty, 6) AS INTEGER) END
       ELSE 4326 END AS INTEGER) AS srid,
  CASE WHEN p AND coalesce(ty, '') <> '' THEN CASE WHEN regexp_matches(ty, '^EPSG:[0-9]+$') THEN 'configured' ELSE 'invalid' END
       ELSE 'default' END AS crs_source,
  CASE WHEN NOT p THEN 'none' WHEN xs AND ys THEN 'both' WHEN NOT xs AND NOT ys THEN 'none' ELSE 'invalid' END AS xy_config
FROM d
"""

DUE_DATASETS_SQL = f"""
WITH c AS (SELECT TIMESTAMP '{DEFAULT_DUE_TIME.isoformat(sep=' ')}' AS t),
d AS (SELECT dataset_id, schedule, last_retrieval_at, CASE schedule
    WHEN '* * * * *' THEN date_trunc('minute', c.t) WHEN '0 * * * *' THEN date_trunc('hour', c.t)
    WHEN '0 4 * * *' THEN date_trunc('day', c.t - INTERVAL 4 HOUR) + INTERVAL 4 HOUR
    WHEN '0 4 * * 1' THEN date_trunc('week', c.t - INTERVAL 4 HOUR) + INTERVAL 4 HOUR
    WHEN '0 4 1 * *' THEN date_trunc('month', c.t - INTERVAL 4 HOUR) + INTERVAL 4 HOUR
    WHEN '0 4 1 1 *' THEN date_trunc('year', c.t - INTERVAL 4 HOUR) + INTERVAL 4 HOUR END AS last_fire
  FROM datasets, c WHERE schedule IN ('* * * * *', '0 * * * *', '0 4 * * *', '0 4 * * 1', '0 4 1 * *', '0 4 1 1 *'))
SELECT dataset_id, schedule, last_fire, last_retrieval_at IS NULL OR CAST(last_retrieval_at AS TIMESTAMP) < last_fire AS due FROM d
"""

_OWN_SQL = ", ".join(f"'{c}'" for c in OWN_COLUMNS)
SELECT_CONFIGURED_COLUMNS_SQL = f"""
WITH d AS (SELECT dataset_id, {_CFG_SQL} AS t FROM datasets),
e AS (SELECT d.dataset_id, CAST(e.key AS INTEGER) AS k, json_extract_string(e.value, '$.original_name') AS src,
        json_extract_string(e.value, '$.new_name') AS nn
      FROM d, json_each(d.t, '$.columns') e
      WHERE NOT coalesce(TRY_CAST(json_extract(e.value, '$.excluded') AS BOOLEAN), false)
        AND json_extract_string(e.value, '$.original_name') IN ({_OWN_SQL})),
cfg AS (SELECT dataset_id FROM d WHERE coalesce(json_array_length(d.t, '$.columns'), 0) > 0),
own AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(OWN_COLUMNS, start=1))}) v(pos, col))
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY k) AS INTEGER) AS position, src AS source_column,
  CASE WHEN coalesce(nn, '') <> '' THEN nn ELSE src END AS output_column FROM e
UNION ALL
SELECT d.dataset_id, CAST(own.pos AS INTEGER), own.col, own.col FROM d, own WHERE d.dataset_id NOT IN (SELECT dataset_id FROM cfg)
"""

_OBJ_SQL = ("CASE WHEN json_valid(transformation) THEN CASE WHEN json_type(transformation) = 'OBJECT' "
            "THEN transformation END END")
VALIDATE_COLUMN_CONFIGS_SQL = f"""
WITH d AS (SELECT dataset_id, {_OBJ_SQL} AS t FROM datasets),
c AS (SELECT dataset_id, t FROM d WHERE coalesce(json_array_length(t, '$.columns'), 0) > 0),
e AS (SELECT c.dataset_id, CAST(e.key AS INTEGER) AS k, json_extract_string(e.value, '$.original_name') AS orig,
        json_extract_string(e.value, '$.new_name') AS nn FROM c, json_each(c.t, '$.columns') e),
n AS (SELECT *, CASE WHEN coalesce(nn, '') <> '' THEN nn ELSE orig END AS name FROM e),
p AS (SELECT dataset_id, k,
        CASE WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty_name'
             WHEN k > min(k) OVER (PARTITION BY dataset_id, name) THEN 'duplicate_name' END AS kind,
        CASE WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN orig ELSE name END AS ename
      FROM n),
f AS (SELECT dataset_id, arg_min({{'kind': kind, 'name': ename}}, k) AS fp FROM p WHERE kind IS NOT NULL GROUP BY dataset_id)
SELECT c.dataset_id, f.fp IS NULL AS valid, f.fp.kind AS error_kind, f.fp.name AS error_name
FROM c LEFT JOIN f USING (dataset_id)
"""

_LIVE_SQL = "(VALUES " + ", ".join(f"({i}, '{c}', '{OWN_COLUMN_LABELS[c]}')"
                                   for i, c in enumerate(OWN_COLUMNS, start=1)) + ") live(pos, name, label)"
CONFIG_OVERLAY_SQL = f"""
WITH d AS (SELECT dataset_id, {_OBJ_SQL} AS t FROM datasets),
e AS (SELECT d.dataset_id, CAST(e.key AS INTEGER) + 1 AS position, e.value AS v FROM d, json_each(d.t, '$.columns') e),
ok AS (SELECT dataset_id FROM e GROUP BY dataset_id
       HAVING bool_and(coalesce(json_type(v) = 'OBJECT' AND json_extract_string(v, '$.original_name') IS NOT NULL, false)))
SELECT e.dataset_id, CAST(e.position AS INTEGER) AS position, json_extract_string(v, '$.original_name') AS original_name,
  coalesce(live.label, json_extract_string(v, '$.original_type')) AS original_type,
  json_extract_string(v, '$.new_name') AS new_name,
  coalesce(TRY_CAST(json_extract(v, '$.excluded') AS BOOLEAN), false) AS excluded,
  json_extract_string(v, '$.cast_type') AS cast_type,
  json_extract_string(v, '$.filter.operator') AS filter_operator, json_extract_string(v, '$.filter.value') AS filter_value
FROM e JOIN ok USING (dataset_id) LEFT JOIN {_LIVE_SQL} ON live.name = json_extract_string(v, '$.original_name')
UNION ALL
SELECT d.dataset_id, CAST(live.pos AS INTEGER), live.name, live.label, NULL, false, NULL, NULL, NULL
FROM d, {_LIVE_SQL} WHERE d.dataset_id NOT IN (SELECT dataset_id FROM ok)
"""

FINAL_TABLE_COLUMNS_SQL = f"""
WITH d AS (SELECT dataset_id, {_OBJ_SQL} AS t FROM datasets),
cfg AS (SELECT dataset_id FROM d WHERE coalesce(json_array_length(t, '$.columns'), 0) > 0),
e AS (SELECT d.dataset_id, CAST(e.key AS INTEGER) AS k, json_extract_string(e.value, '$.original_name') AS src,
        json_extract_string(e.value, '$.new_name') AS nn, json_extract_string(e.value, '$.cast_type') AS ct
      FROM d, json_each(d.t, '$.columns') e
      WHERE NOT coalesce(TRY_CAST(json_extract(e.value, '$.excluded') AS BOOLEAN), false)
        AND json_extract_string(e.value, '$.original_name') IN ({_OWN_SQL})),
base AS (SELECT dataset_id, k AS ord, CASE WHEN coalesce(nn, '') <> '' THEN nn ELSE src END AS column_name,
           CASE WHEN ct IN ('boolean', 'numeric', 'text', 'date') AND NOT (src = 'code' AND ct = 'date') THEN ct
                WHEN src = 'code' THEN 'numeric' ELSE 'text' END AS type_label FROM e
         UNION ALL
         SELECT d.dataset_id, live.pos, live.name, live.label FROM d, {_LIVE_SQL}
         WHERE d.dataset_id NOT IN (SELECT dataset_id FROM cfg)),
xy AS (SELECT dataset_id FROM d WHERE coalesce(json_extract_string(t, '$.force_projection.x_column'), '') <> ''
         AND coalesce(json_extract_string(t, '$.force_projection.y_column'), '') <> ''),
has AS (SELECT DISTINCT dataset_id FROM base),
extra AS (SELECT dataset_id, 1000000 AS ord, 'geom_x' AS column_name, 'numeric' AS type_label FROM has
            WHERE dataset_id IN (SELECT dataset_id FROM xy)
          UNION ALL SELECT dataset_id, 1000001, 'geom_y', 'numeric' FROM has WHERE dataset_id IN (SELECT dataset_id FROM xy)
          UNION ALL SELECT dataset_id, 1000002, 'geom_srid', 'numeric' FROM has)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY ord) AS INTEGER) AS position,
  column_name, type_label FROM (SELECT * FROM base UNION ALL SELECT * FROM extra)
"""

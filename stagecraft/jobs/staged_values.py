"""Row-level jobs over staged rows: casts, points, geometry text, filters,
renames and previews.

Every job here is one narrow stage over ``staged_rows`` (no shuffle) unless it
aggregates per dataset, in which case Spark's partial aggregation combines a
dominant dataset inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import geometry as geo
from stagecraft.functions import values as val
from stagecraft.functions.config import effective_srid, parse_config
from stagecraft.jobs.common import LARGEST_STAGED_DATASET_SQL, largest_staged_dataset
from stagecraft.operators.reencode import reencode_utf8_as
from stagecraft.operators.transform import match_filter, rename_simultaneously
from stagecraft.tables import OWN_COLUMN_LABELS, OWN_COLUMNS, read_table

# --- reference SQL building blocks (DuckDB) ---------------------------------
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUMBER_SQL = ("CASE WHEN regexp_matches(" + _TRIM + ", '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
               "THEN CAST(" + _TRIM + " AS DOUBLE) END")


def _num_sql(c: str) -> str:
    return _NUMBER_SQL.format(c=c)


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_rows")


# ---------------------------------------------------------------------------
def cast_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged flag text as booleans by the fixed true/false word lists."""
    s = staged(spark, base_dir)
    return s.select("dataset_id", "line_no", "flag_text", val.to_boolean(F.col("flag_text")).alias("flag"))


CAST_BOOLEAN_SQL = """
SELECT dataset_id, line_no, flag_text,
  CASE WHEN lower(regexp_replace(flag_text, '^\\s+|\\s+$', '', 'g')) IN ('true','1','yes','on','t','y') THEN true
       WHEN lower(regexp_replace(flag_text, '^\\s+|\\s+$', '', 'g')) IN ('false','0','no','off','f','n') THEN false END AS flag
FROM staged_rows
"""


def cast_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged amount text as doubles; anything but a plain decimal number is null."""
    s = staged(spark, base_dir)
    return s.select("dataset_id", "line_no", "amount_text", val.to_number(F.col("amount_text")).alias("amount"))


CAST_NUMERIC_SQL = f"""
SELECT dataset_id, line_no, amount_text, {_num_sql('amount_text')} AS amount FROM staged_rows
"""


def cast_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged integer code as decimal text; null stays null."""
    s = staged(spark, base_dir)
    return s.select("dataset_id", "line_no", "code", val.to_text(F.col("code")).alias("code_text"))


CAST_TEXT_SQL = "SELECT dataset_id, line_no, code, CAST(code AS VARCHAR) AS code_text FROM staged_rows"


def cast_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged date text as UTC timestamps by a fixed ordered list of layouts."""
    s = staged(spark, base_dir)
    return s.select("dataset_id", "line_no", "date_text",
                    val.to_timestamp_fixed(F.col("date_text")).alias("date_value"))


_DATE_TRIM = "regexp_replace(date_text, '^\\s+|\\s+$', '', 'g')"
CAST_DATE_SQL = f"""
SELECT dataset_id, line_no, date_text,
  CAST(coalesce(
    CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%d') END,
    CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%dT%H:%M:%S') END,
    CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%d %H:%M:%S') END
  ) AS TIMESTAMP) AS date_value
FROM staged_rows
"""


def cast_bad_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: rows, and how many present values each cast turns into null."""
    s = staged(spark, base_dir)

    def bad(text, typed):
        return F.sum(F.when(F.col(text).isNotNull() & typed.isNull(), 1).otherwise(0)).cast("long")

    return s.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        bad("amount_text", val.to_number(F.col("amount_text"))).alias("bad_amount"),
        bad("flag_text", val.to_boolean(F.col("flag_text"))).alias("bad_flag"),
        bad("date_text", val.to_timestamp_fixed(F.col("date_text"))).alias("bad_date"),
    )


_FLAG_WORD = "lower(regexp_replace(flag_text, '^\\s+|\\s+$', '', 'g'))"
CAST_BAD_VALUE_REPORT_SQL = f"""
WITH c AS (
  SELECT dataset_id, amount_text, flag_text, date_text, {_num_sql('amount_text')} AS amount,
    CASE WHEN {_FLAG_WORD} IN ('true','1','yes','on','t','y','false','0','no','off','f','n') THEN true END AS flag,
    coalesce(
      CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%d') END,
      CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%d %H:%M:%S') END
    ) AS date_value
  FROM staged_rows
)
SELECT dataset_id, count(*) AS rows,
  sum(CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 1 ELSE 0 END) AS bad_amount,
  sum(CASE WHEN flag_text IS NOT NULL AND flag IS NULL THEN 1 ELSE 0 END) AS bad_flag,
  sum(CASE WHEN date_text IS NOT NULL AND date_value IS NULL THEN 1 ELSE 0 END) AS bad_date
FROM c GROUP BY dataset_id
"""


def suggest_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and staged text column, the type that all its present values can be cast to.

    Every column is counted in one pass over the rows, which are never unpivoted."""
    casts = {"boolean": val.to_boolean, "numeric": val.to_number, "date": val.to_timestamp_fixed}
    texts = [c for c, label in OWN_COLUMN_LABELS.items() if label == "text"]
    counts = [F.count(F.when(val.strip_ws(F.col(c)) != "", 1)).alias(f"{c}_present") for c in texts]
    counts += [F.count(cast(F.col(c))).alias(f"{c}_{kind}") for c in texts for kind, cast in casts.items()]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_present").alias("present"),
                                 *[F.col(f"{c}_{kind}").alias(f"as_{kind}") for kind in casts]) for c in texts])
    each = staged(spark, base_dir).groupBy("dataset_id").agg(*counts).select("dataset_id", F.explode(entries).alias("e"))
    suggested = F.when(F.col("present") == 0, F.lit("text"))
    for kind in casts:
        suggested = suggested.when(F.col(f"as_{kind}") == F.col("present"), F.lit(kind))
    return each.select("dataset_id", "e.*").withColumn("suggested_type", suggested.otherwise(F.lit("text")))


def _suggestion_sql(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    date = _DATE_SQL.replace("date_text", c)
    return f"""SELECT dataset_id, '{c}' AS column_name, count(*) FILTER (WHERE {trimmed} <> '') AS present,
  count(*) FILTER (WHERE lower({trimmed}) IN ('true','1','yes','on','t','y','false','0','no','off','f','n')) AS as_boolean,
  count({_num_sql(c)}) AS as_numeric, count({date}) AS as_date FROM staged_rows GROUP BY dataset_id"""


_DATE_SQL = f"""coalesce(
    CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({_DATE_TRIM}, '%Y-%m-%d') END,
    CASE WHEN regexp_matches({_DATE_TRIM}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
      THEN try_strptime(replace({_DATE_TRIM}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"""
SUGGEST_COLUMN_TYPES_SQL = f"""
WITH c AS ({" UNION ALL ".join(_suggestion_sql(c) for c, label in OWN_COLUMN_LABELS.items() if label == "text")})
SELECT *, CASE WHEN present = 0 THEN 'text' WHEN as_boolean = present THEN 'boolean' WHEN as_numeric = present THEN 'numeric'
  WHEN as_date = present THEN 'date' ELSE 'text' END AS suggested_type FROM c
"""


def points_from_xy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point coordinates from the staged X/Y text; both must be numbers."""
    pts = geo.with_points(staged(spark, base_dir), keep=["dataset_id", "line_no"])
    return pts.select("dataset_id", "line_no", "x", "y", F.col("x").isNotNull().alias("has_point"))


POINTS_FROM_XY_SQL = f"""
WITH p AS (SELECT dataset_id, line_no, {_num_sql('x_text')} AS x, {_num_sql('y_text')} AS y FROM staged_rows)
SELECT dataset_id, line_no,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y,
  (x IS NOT NULL AND y IS NOT NULL) AS has_point
FROM p
"""


def coordinate_quality_gate(spark: SparkSession, base_dir: str, max_bad_share: float = 0.8) -> DataFrame:
    """Per dataset, over all its rows at once: share of non-numeric X and Y,
    and whether points may be built (fails when either share exceeds 0.8)."""
    s = staged(spark, base_dir)

    def share(c):
        return F.avg(F.when(val.to_number(F.col(c)).isNull(), 1.0).otherwise(0.0))

    out = s.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        share("x_text").alias("bad_x_share"),
        share("y_text").alias("bad_y_share"),
    )
    return out.withColumn("passes", ~((F.col("bad_x_share") > max_bad_share) | (F.col("bad_y_share") > max_bad_share)))


COORDINATE_QUALITY_GATE_SQL = f"""
WITH b AS (SELECT dataset_id, CASE WHEN {_num_sql('x_text')} IS NULL THEN 1.0 ELSE 0.0 END AS bx,
                  CASE WHEN {_num_sql('y_text')} IS NULL THEN 1.0 ELSE 0.0 END AS b_y FROM staged_rows)
SELECT dataset_id, count(*) AS rows, avg(bx) AS bad_x_share, avg(b_y) AS bad_y_share,
       NOT (avg(bx) > 0.8 OR avg(b_y) > 0.8) AS passes
FROM b GROUP BY dataset_id
"""


def geometry_wkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged X/Y points rendered as WKT text; null when either is missing."""
    pts = geo.with_points(staged(spark, base_dir), keep=["dataset_id", "line_no"])
    return pts.select("dataset_id", "line_no", geo.point_wkt(F.col("x"), F.col("y")).alias("wkt"))


def geojson_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """GeoJSON Feature text of every staged row with numeric X and Y."""
    pts = geo.with_points(staged(spark, base_dir), keep=["dataset_id", "line_no", "name", "city", "category"])
    return (pts.where(F.col("x").isNotNull())
            .select("dataset_id", "line_no",
                    geo.point_feature_json(F.col("x"), F.col("y"), ["name", "city", "category"]).alias("feature")))


_BOX_NUM = r"-?[0-9]+(?:\.[0-9]+)?"
_BOX_PATTERN = rf"^BOX\(({_BOX_NUM}) ({_BOX_NUM}),({_BOX_NUM}) ({_BOX_NUM})\)\z"


def parse_extent_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse 'BOX(minx miny,maxx maxy)' texts built from staged X/Y text."""
    s = staged(spark, base_dir).where(F.col("x_text").isNotNull() & F.col("y_text").isNotNull())
    xy = F.concat(F.col("x_text"), F.lit(" "), F.col("y_text"))
    box = F.concat(F.lit("BOX("), xy, F.lit(","), xy, F.lit(")"))
    ok = box.rlike(_BOX_PATTERN)

    def part(i):
        return F.when(ok, F.regexp_extract(box, _BOX_PATTERN, i).cast("double"))

    return s.select("dataset_id", "line_no", box.alias("box_text"), ok.alias("ok"),
                    part(1).alias("minx"), part(2).alias("miny"), part(3).alias("maxx"), part(4).alias("maxy"))


PARSE_EXTENT_BOX_SQL = """
WITH b AS (SELECT dataset_id, line_no, 'BOX(' || x_text || ' ' || y_text || ',' || x_text || ' ' || y_text || ')' AS box_text
           FROM staged_rows WHERE x_text IS NOT NULL AND y_text IS NOT NULL),
m AS (SELECT *, regexp_matches(box_text, '^BOX\\((-?[0-9]+(\\.[0-9]+)?) (-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+(\\.[0-9]+)?) (-?[0-9]+(\\.[0-9]+)?)\\)$') AS ok FROM b)
SELECT dataset_id, line_no, box_text, ok,
  CASE WHEN ok THEN CAST(regexp_extract(box_text, '^BOX\\(([^ ]+) ([^,]+),([^ ]+) ([^)]+)\\)$', 1) AS DOUBLE) END AS minx,
  CASE WHEN ok THEN CAST(regexp_extract(box_text, '^BOX\\(([^ ]+) ([^,]+),([^ ]+) ([^)]+)\\)$', 2) AS DOUBLE) END AS miny,
  CASE WHEN ok THEN CAST(regexp_extract(box_text, '^BOX\\(([^ ]+) ([^,]+),([^ ]+) ([^)]+)\\)$', 3) AS DOUBLE) END AS maxx,
  CASE WHEN ok THEN CAST(regexp_extract(box_text, '^BOX\\(([^ ]+) ([^,]+),([^ ]+) ([^)]+)\\)$', 4) AS DOUBLE) END AS maxy
FROM m
"""


# --- filters ----------------------------------------------------------------
_FILTER_OUTPUT = ["dataset_id", "loaded_at", "line_no", "name", "city", "category", "code"]


def _filter_job(spark, base_dir, operator, column, value):
    s = staged(spark, base_dir)
    return s.where(match_filter(F.col(column), operator, value)).select(*_FILTER_OUTPUT)


def filter_exactly(spark: SparkSession, base_dir: str, column: str = "city", value: str = "Lorme") -> DataFrame:
    """Staged rows whose column text equals the value, ignoring case."""
    return _filter_job(spark, base_dir, "exactly", column, value)


def filter_contains(spark: SparkSession, base_dir: str, column: str = "category", value: str = "0%") -> DataFrame:
    """Staged rows whose column text contains the value (wildcards literal), ignoring case."""
    return _filter_job(spark, base_dir, "contains", column, value)


def filter_starts_with(spark: SparkSession, base_dir: str, column: str = "city", value: str = "mont") -> DataFrame:
    """Staged rows whose column text starts with the value, ignoring case."""
    return _filter_job(spark, base_dir, "starts_with", column, value)


FILTER_EXACTLY_SQL = ("SELECT dataset_id, loaded_at, line_no, name, city, category, code FROM staged_rows "
                      "WHERE lower(city) = lower('Lorme')")
FILTER_CONTAINS_SQL = ("SELECT dataset_id, loaded_at, line_no, name, city, category, code FROM staged_rows "
                       "WHERE contains(lower(category), lower('0%'))")
FILTER_STARTS_WITH_SQL = ("SELECT dataset_id, loaded_at, line_no, name, city, category, code FROM staged_rows "
                          "WHERE starts_with(lower(city), lower('mont'))")


def rename_columns(spark: SparkSession, base_dir: str,
                   mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename staged columns simultaneously (name and city swap, category to type)."""
    mapping = mapping or {"name": "city", "city": "name", "category": "type"}
    s = staged(spark, base_dir).select("dataset_id", "line_no", "name", "city", "category")
    out = rename_simultaneously(s, mapping)
    return out.select("dataset_id", "line_no", "name", "city", "type")


RENAME_COLUMNS_SQL = "SELECT dataset_id, line_no, city AS name, name AS city, category AS type FROM staged_rows"


def reencode_text_columns(spark: SparkSession, base_dir: str, encoding: str = "iso-8859-1") -> DataFrame:
    """Name and city re-read as if their UTF-8 bytes were in a single-byte encoding."""
    s = staged(spark, base_dir)
    return s.select("dataset_id", "line_no",
                    reencode_utf8_as(F.col("name"), encoding).alias("name"),
                    reencode_utf8_as(F.col("city"), encoding).alias("city"))


# --- geometry text -----------------------------------------------------------
def parse_geometry_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged geometry text (hex WKB or WKT) parsed into type, vertex count and point."""
    g = geo.with_geometry(staged(spark, base_dir), keep=["dataset_id", "line_no", "geom_text"])
    return (g.select("dataset_id", "line_no", "geom_text",
                    F.col("g.geometry_type").alias("geometry_type"),
                    F.col("g.vertex_count").alias("vertex_count"),
                    F.col("g.point_x").alias("point_x"),
                    F.col("g.point_y").alias("point_y")))


def dataset_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box per dataset over every vertex of its parsed geometries."""
    g = (geo.with_geometry(staged(spark, base_dir), keep=["dataset_id"])
         .select("dataset_id", F.col("g.vertex_count").alias("n"), "g.minx", "g.miny", "g.maxx", "g.maxy"))
    agg = g.groupBy("dataset_id").agg(
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).cast("long").alias("geometries"),
        F.min("minx").alias("minx"), F.min("miny").alias("miny"),
        F.max("maxx").alias("maxx"), F.max("maxy").alias("maxy"),
    )
    dminx, dminy, dmaxx, dmaxy = geo.DEFAULT_EXTENT
    empty = F.col("geometries") == 0
    return agg.select(
        "dataset_id", "geometries",
        F.when(empty, F.lit(dminx)).otherwise(F.col("minx")).alias("minx"),
        F.when(empty, F.lit(dminy)).otherwise(F.col("miny")).alias("miny"),
        F.when(empty, F.lit(dmaxx)).otherwise(F.col("maxx")).alias("maxx"),
        F.when(empty, F.lit(dmaxy)).otherwise(F.col("maxy")).alias("maxy"),
    )


def drop_empty_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset, over all its rows: whether any geometry text parses (the
    staging keeps its geometry column) or none does (it becomes tabular)."""
    g = geo.with_geometry(staged(spark, base_dir), keep=["dataset_id"])
    return (g.groupBy("dataset_id")
            .agg(F.sum(F.when(F.col("g").isNotNull(), 1).otherwise(0)).cast("long").alias("parsed"))
            .withColumn("keeps_geometry", F.col("parsed") > 0))


# --- projections ----------------------------------------------------------------
def reproject_to_wgs84(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged points as longitude/latitude for map previews, by each dataset's SRID."""
    pts = geo.with_points(staged(spark, base_dir), keep=["dataset_id", "line_no"]).where(F.col("x").isNotNull())
    srids = (read_table(spark, base_dir, "datasets")
             .select("dataset_id", effective_srid(parse_config(F.col("transformation"))).alias("srid")))
    # Left join on the dataset key: the catalog side is narrow (two columns);
    # a dominant dataset on the staged side is split by adaptive skew handling.
    joined = pts.join(srids, "dataset_id", "left").withColumn("srid", F.coalesce(F.col("srid"), F.lit(geo.WGS84)))
    lon, lat, ok = geo.to_wgs84(F.col("x"), F.col("y"), F.col("srid"))
    return joined.select("dataset_id", "line_no", "srid", lon.alias("lon"), lat.alias("lat"), ok.alias("reprojected"))


# --- pages and previews ------------------------------------------------------------
def read_staging_page(spark: SparkSession, base_dir: str, dataset_id: str | None = None,
                      offset: int = 0, limit: int = 10, city: str | None = None) -> DataFrame:
    """One page of a dataset's staged rows in a stable order; the filter is
    applied before the page is cut."""
    dataset_id = dataset_id or largest_staged_dataset(spark, base_dir)
    s = staged(spark, base_dir).where(F.col("dataset_id") == dataset_id)
    if city is not None:
        s = s.where(match_filter(F.col("city"), "exactly", city))
    order = [F.col(c).asc_nulls_last() for c in ("name", "city", "code")]
    return s.select("name", "city", "code").orderBy(*order).offset(offset).limit(limit)


READ_STAGING_PAGE_SQL = f"""
SELECT name, city, code FROM staged_rows WHERE dataset_id = {LARGEST_STAGED_DATASET_SQL}
ORDER BY name ASC NULLS LAST, city ASC NULLS LAST, code ASC NULLS LAST LIMIT 10 OFFSET 0
"""


def preview_raw(spark: SparkSession, base_dir: str, dataset_id: str | None = None, rows: int = 10) -> DataFrame:
    """First rows of a dataset's raw staging in a stable order, ignoring its configuration."""
    dataset_id = dataset_id or largest_staged_dataset(spark, base_dir)
    s = staged(spark, base_dir).where(F.col("dataset_id") == dataset_id).select(*OWN_COLUMNS)
    return s.orderBy(*[F.col(c).asc_nulls_last() for c in OWN_COLUMNS]).limit(rows)


PREVIEW_RAW_SQL = f"""
SELECT {', '.join(OWN_COLUMNS)} FROM staged_rows WHERE dataset_id = {LARGEST_STAGED_DATASET_SQL}
ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in OWN_COLUMNS)} LIMIT 10
"""


_SRID_SQL = ("coalesce(CASE WHEN json_valid(transformation) THEN CASE WHEN regexp_matches("
             "json_extract_string(transformation, '$.force_projection.type'), '^EPSG:[0-9]+$') THEN CAST(split_part("
             "json_extract_string(transformation, '$.force_projection.type'), ':', 2) AS INTEGER) END END, 4326)")
REPROJECT_TO_WGS84_SQL = f"""
WITH p AS (SELECT dataset_id, line_no, {_num_sql('x_text')} AS x, {_num_sql('y_text')} AS y FROM staged_rows),
s AS (SELECT dataset_id, {_SRID_SQL} AS srid FROM datasets)
SELECT p.dataset_id, p.line_no, CAST(coalesce(s.srid, 4326) AS INTEGER) AS srid,
  CASE WHEN coalesce(s.srid, 4326) = 3857 THEN degrees(p.x / 6378137.0) ELSE p.x END AS lon,
  CASE WHEN coalesce(s.srid, 4326) = 3857 THEN degrees(2 * atan(exp(p.y / 6378137.0)) - pi() / 2) ELSE p.y END AS lat,
  coalesce(s.srid, 4326) IN (4326, 3857) AS reprojected
FROM p LEFT JOIN s USING (dataset_id) WHERE p.x IS NOT NULL AND p.y IS NOT NULL
"""

"""GeoParquet: Parquet files whose footer carries 'geo' metadata naming the
primary geometry column (WKB) and its CRS.

Footers are read per file in a distributed ``mapInPandas`` (metadata only, no
row data) and tell how to read each file.  Each file's
primary geometry column becomes ``geom`` (an existing ``geom`` column is
overwritten) with its SRID in ``geom_srid``; files without 'geo' metadata stay
tabular (``geom`` null).
"""

from __future__ import annotations

import json
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.session import ship_library

GEOMETRY_COLUMN = "geom"
# SRID of lon/lat data when the geo metadata gives no CRS (OGC:CRS84).
DEFAULT_GEO_SRID = 4326
FOOTER_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("primary_column", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("srid", T.IntegerType()),
])


def geometry_of_footer(meta: dict[bytes, bytes] | None) -> tuple[str | None, str | None, int | None]:
    """Primary geometry column, its encoding and SRID by a file's footer; nulls for plain Parquet."""
    geo = (meta or {}).get(b"geo")
    if geo is None:
        return None, None, None
    doc = json.loads(geo)
    primary = doc.get("primary_column")
    col = (doc.get("columns") or {}).get(primary) or {}
    srid = DEFAULT_GEO_SRID
    if "crs" in col:
        crs = col["crs"]
        ident = (crs or {}).get("id") if isinstance(crs, dict) else None
        srid = int(ident["code"]) if ident and str(ident.get("authority", "")).upper() == "EPSG" else 0
    return primary, col.get("encoding"), srid


def _footers(batches):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for uri in batch["_file"]:
            fs, path = pafs.FileSystem.from_uri(uri)
            meta = pq.read_metadata(path, filesystem=fs).metadata or {}
            out.append((uri, *geometry_of_footer(meta)))
        yield pd.DataFrame(out, columns=["_file", "primary_column", "encoding", "srid"])


def file_geometry_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Per file: primary geometry column, its encoding and SRID (nulls for plain Parquet)."""
    ship_library(spark)
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("_file")).distinct()
    return files.mapInPandas(_footers, FOOTER_SCHEMA)


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Rows of (Geo)Parquet files with their primary geometry as ``geom``.

    Files are read apart by their primary geometry column and its SRID: other files may hold ordinary values,
    also of another type, in a column of that name, and keep them.
    """
    meta = file_geometry_metadata(spark, path)
    files: dict[tuple[str | None, int | None], list[str]] = {}
    for r in meta.select("_file", "primary_column", "srid").collect():  # one short row for each file
        files.setdefault((r["primary_column"], r["srid"]), []).append(unquote(r["_file"]))
    parts = []
    for (primary, srid), names in files.items():
        data = spark.read.option("mergeSchema", True).option("basePath", path).parquet(*names)
        keep = [c for c in data.columns if c not in (primary, GEOMETRY_COLUMN)]
        geom = F.col(primary) if primary in data.columns else F.lit(None).cast("binary")
        parts.append(data.select(*keep, geom.alias(GEOMETRY_COLUMN), F.lit(srid).cast("int").alias("geom_srid")))
    if not parts:
        return spark.read.parquet(path).withColumns({GEOMETRY_COLUMN: F.lit(None).cast("binary"), "geom_srid": F.lit(None).cast("int")})
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    last = [GEOMETRY_COLUMN, "geom_srid"]
    return rows.select(*[c for c in rows.columns if c not in last], *last)

"""Geometry of staged rows: points from X/Y text, WKT/WKB parsing, WKT and
GeoJSON rendering, and the two platform projections.

No geometry library is assumed on the executors.  Points are plain ``x``/``y``
double columns.  General geometry text is summarised into a struct (type,
vertex count, bounding box, point coordinates):

* WKT is recognised and measured in the JVM with regular expressions and
  higher-order array functions, so it stays inside whole-stage code generation;
* hex WKB, which needs byte-level decoding, and collections, whose members may
  be collections again, go through one Arrow-batched pandas UDF that only
  receives those rows.

``geometry_wkb`` gives the whole geometry as it is stored in final tables.
"""

from __future__ import annotations

import math
import re
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from stagecraft.functions import shapes
from stagecraft.functions.values import strip_ws, to_number
from stagecraft.session import ship_library_to_active_session

# Mean earth radius of the spherical (web) Mercator projection, in metres.
EARTH_RADIUS = 6378137.0
WGS84 = 4326
WEB_MERCATOR = 3857

# Extent reported for a dataset without any coordinate.
DEFAULT_EXTENT = (-1.0, -1.0, 0.0, 0.0)

GEOMETRY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("geometry_type", T.StringType()), T.StructField("vertex_count", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for n in ("point_x", "point_y", "minx", "miny", "maxx", "maxy")]
)

_HEX = re.compile("[0-9A-Fa-f]+")

# --- WKT grammar ------------------------------------------------------------
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_COORD = rf"{_NUM}\s+{_NUM}(?:\s+{_NUM}){{0,2}}"
_COORD_XY = rf"({_NUM})\s+({_NUM})(?:\s+{_NUM}){{0,2}}"
_POINT = rf"\(\s*{_COORD}\s*\)"
_LINE = rf"\(\s*{_COORD}(?:\s*,\s*{_COORD})*+\s*\)"
_POLY = rf"\(\s*{_LINE}(?:\s*,\s*{_LINE})*+\s*\)"
_MPOINT = rf"\(\s*(?:{_POINT}|{_COORD})(?:\s*,\s*(?:{_POINT}|{_COORD}))*+\s*\)"
_MPOLY = rf"\(\s*{_POLY}(?:\s*,\s*{_POLY})*+\s*\)"
_WKT_BODIES = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _POLY,
    "MULTIPOINT": _MPOINT,
    "MULTILINESTRING": _POLY,
    "MULTIPOLYGON": _MPOLY,
}
_LINEAR = ("LINESTRING", "MULTILINESTRING")
_AREAL = ("POLYGON", "MULTIPOLYGON")


def _wkt_pattern(kind: str) -> str:
    return rf"(?i)^\s*{kind}(?:\s*(?:ZM|Z|M))?\s*(?:EMPTY|{_WKT_BODIES[kind]})\s*\z"


def _parts_ok(text: Column, kind: str) -> Column:
    """Lines need two vertices; polygon rings four and closed."""
    parts = F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)
    if kind in _LINEAR:
        return F.forall(parts, lambda g: F.size(F.regexp_extract_all(g, F.lit(_COORD_XY), 1)) >= 2)
    if kind in _AREAL:
        def ring_ok(g):
            xs = F.regexp_extract_all(g, F.lit(_COORD_XY), 1)
            ys = F.regexp_extract_all(g, F.lit(_COORD_XY), 2)
            return ((F.size(xs) >= 4)
                    & (F.try_element_at(xs, F.lit(1)).cast("double") == F.try_element_at(xs, F.lit(-1)).cast("double"))
                    & (F.try_element_at(ys, F.lit(1)).cast("double") == F.try_element_at(ys, F.lit(-1)).cast("double")))
        return F.forall(parts, ring_ok)
    return F.lit(True)


def wkt_summary(text: Column) -> Column:
    """Summary struct of WKT text; null when the text is not valid WKT."""
    kind = F.upper(F.regexp_extract(text, r"^\s*([A-Za-z]+)", 1))
    valid = F.lit(False)
    for k in _WKT_BODIES:
        valid = F.when(kind == k, text.rlike(_wkt_pattern(k)) & _parts_ok(text, k)).otherwise(valid)
    xs = F.regexp_extract_all(text, F.lit(_COORD_XY), 1).cast("array<double>")
    ys = F.regexp_extract_all(text, F.lit(_COORD_XY), 2).cast("array<double>")
    single = (kind == "POINT") & (F.size(xs) == 1)
    summary = F.struct(
        kind.alias("geometry_type"),
        F.size(xs).cast("int").alias("vertex_count"),
        F.when(single, F.try_element_at(xs, F.lit(1))).alias("point_x"),
        F.when(single, F.try_element_at(ys, F.lit(1))).alias("point_y"),
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )
    return F.when(valid, summary)


# --- whole geometries ---------------------------------------------------------
def _shape(text: str) -> dict | None:
    """The shape of hex WKB or WKT, null when unreadable."""
    try:
        return shapes.from_wkb(bytes.fromhex(text)) if _HEX.fullmatch(text) else shapes.from_wkt(text)
    except (ValueError, RecursionError):
        return None


def _summary_row(text: str | None) -> dict | None:
    shape = None if text is None else _shape(text)
    if shape is None:
        return None
    kind, pts = shape["type"].upper(), list(shapes.positions(shape))
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    single = kind == "POINT" and len(pts) == 1
    return {
        "geometry_type": kind,
        "vertex_count": len(pts),
        "point_x": xs[0] if single else None,
        "point_y": ys[0] if single else None,
        "minx": min(xs) if xs else None,
        "miny": min(ys) if ys else None,
        "maxx": max(xs) if xs else None,
        "maxy": max(ys) if ys else None,
    }


@pandas_udf(T.BinaryType())
def _wkb_udf(text: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
    def encode(text, x, y) -> bytes | None:
        if not math.isnan(x):
            return struct.pack("<BIdd", 1, 1, x, y)
        shape = _shape(text) if text else None
        return None if shape is None else bytes.fromhex(text) if _HEX.fullmatch(text) else shapes.to_wkb(shape)

    return pd.Series([encode(*row) for row in zip(text, x.astype("float64"), y.astype("float64"))], dtype=object)


def geometry_wkb(text: Column, x: Column, y: Column) -> Column:
    """WKB of the point ``x``, ``y`` or, where there is none, of the geometry text; null when unreadable."""
    ship_library_to_active_session()
    return _wkb_udf(strip_ws(text), x, y)


@pandas_udf(GEOMETRY_SUMMARY_SCHEMA)
def _summary_udf(text: pd.Series) -> pd.DataFrame:
    rows = [_summary_row(v) for v in text]
    cols = ["geometry_type", "vertex_count", "point_x", "point_y", "minx", "miny", "maxx", "maxy"]
    frame = pd.DataFrame([r if r is not None else {c: None for c in cols} for r in rows], columns=cols)
    frame["vertex_count"] = frame["vertex_count"].astype("Int32")
    for c in cols[2:]:
        frame[c] = frame[c].astype("float64")
    return frame


def is_hex(text: Column) -> Column:
    return text.rlike(r"^[0-9A-Fa-f]+\z")


def geometry_summary(geom_text: Column, trimmed: bool = False) -> Column:
    """Parse geometry text into a summary struct, null when unreadable.

    Null, empty or blank text is null.  Text of hex digits only is read as WKB
    (it can never be WKT); any other text is read as WKT, keywords in any case.
    """
    ship_library_to_active_session()
    t = geom_text if trimmed else strip_ws(geom_text)
    nested = is_hex(t) | t.rlike(r"(?i)^GEOMETRYCOLLECTION")
    parsed = _summary_udf(F.when(nested, t))
    return (F.when(t.isNull() | (t == ""), F.lit(None))
            .when(nested, F.when(parsed["geometry_type"].isNotNull(), parsed))
            .otherwise(wkt_summary(t)))


# --- points and projections ---------------------------------------------------

def points_xy(x_text: Column, y_text: Column) -> tuple[Column, Column]:
    """Point coordinates from X/Y text: both must be plain numbers, else both null."""
    x = to_number(x_text)
    y = to_number(y_text)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def with_geometry(df, text: str = "geom_text", keep: list[str] | None = None, name: str = "g"):
    """``df`` with the geometry summary of ``text`` in column ``name``; the
    text is trimmed once, in its own projection."""
    keep = keep if keep is not None else [c for c in df.columns if c != name]
    trimmed = df.select(*keep, strip_ws(F.col(text)).alias("_gt"))
    return trimmed.select(*keep, geometry_summary(F.col("_gt"), trimmed=True).alias(name))


def with_points(df, x_text: str = "x_text", y_text: str = "y_text", keep: list[str] | None = None):
    """``df`` with point columns ``x`` and ``y`` from X/Y text (both plain
    numbers, else both null).  The text is parsed once, in its own projection,
    and the both-or-neither rule is applied on the parsed values."""
    keep = keep if keep is not None else [c for c in df.columns if c not in ("x", "y")]
    parsed = df.select(*keep, to_number(F.col(x_text)).alias("_px"), to_number(F.col(y_text)).alias("_py"))
    both = F.col("_px").isNotNull() & F.col("_py").isNotNull()
    return parsed.select(*keep, F.when(both, F.col("_px")).alias("x"), F.when(both, F.col("_py")).alias("y"))


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Spherical Mercator metres (EPSG:3857) to degrees (EPSG:4326)."""
    lon = F.degrees(x / F.lit(EARTH_RADIUS))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))
    return lon, lat


def to_wgs84(x: Column, y: Column, srid: Column) -> tuple[Column, Column, Column]:
    """Longitude/latitude for the two platform projections; other SRIDs are kept
    unconverted and flagged as not reprojected."""
    lon_m, lat_m = mercator_to_lonlat(x, y)
    merc = srid == WEB_MERCATOR
    lon = F.when(merc, lon_m).otherwise(x)
    lat = F.when(merc, lat_m).otherwise(y)
    return lon, lat, srid.isin(WGS84, WEB_MERCATOR)


def plain_decimal_text(v: Column) -> Column:
    """Shortest round-trip text of a double without exponent or trailing zeros.

    Spark prints large and small doubles in scientific form ('1.0E7'); the
    digits are shifted back to positional form here, in the JVM.
    """
    s = v.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, r"^-", "")
    mant = F.substring_index(body, "E", 1)
    exp = F.when(body.contains("E"), F.substring_index(body, "E", -1).cast("int")).otherwise(F.lit(0))
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exp
    n = F.length(digits)
    whole = (F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
             .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                 F.substr(digits, point + 1))))
    out = F.regexp_replace(whole, r"(\.[0-9]*?)0+$", "$1")
    out = F.regexp_replace(out, r"\.$", "")
    out = F.regexp_replace(out, r"^0+([0-9])", "$1")
    return F.when(neg & (out != "0"), F.concat(F.lit("-"), out)).otherwise(out)


def point_wkt(x: Column, y: Column) -> Column:
    """'POINT (x y)' with plain decimal numbers; null when either is null."""
    return F.when(x.isNotNull() & y.isNotNull(),
                  F.concat(F.lit("POINT ("), plain_decimal_text(x), F.lit(" "), plain_decimal_text(y), F.lit(")")))


def point_feature_json(x: Column, y: Column, properties: list[str]) -> Column:
    """GeoJSON Feature text of a point with the given columns as properties."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(x, y).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})

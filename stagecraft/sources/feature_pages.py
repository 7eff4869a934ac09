"""Landed pages of feature services (WFS / OGC API Features), and the plan of
requests that fetches every page of an advertised layer.

Pages are GeoJSON FeatureCollections.  Per-layer decisions -- a page that does
not parse refuses the layer, an empty page ends it -- are small keyed
aggregates joined back to the pages, never a window over a whole layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.functions.values import strip_ws

PAGE_SCHEMA = (
    "type string, features array<struct<id: string, geometry: struct<type: string, coordinates: string>, "
    "properties: struct<id: bigint, nom: string, classe: string, hauteur: double>>>"
)
LAYER_KEY = ["service_url", "layer"]

# JSON output formats to request from a WFS, in order of preference.
JSON_FORMATS = ["application/json", "application/geo+json", "json", "geojson"]
# Fixed request parameters of a paged WFS GetFeature request.
WFS_VERSION = "2.0.0"
WFS_JSON_FORMAT = "application/json"


def _parses(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def page_layers(pages: DataFrame) -> DataFrame:
    """Per layer: whether every page parses, and the start of its first empty page."""
    parsed = pages.select(*LAYER_KEY, "start_index", _parses(F.col("body")).alias("_ok"),
                          F.from_json("body", PAGE_SCHEMA).alias("_page"))
    return parsed.groupBy(*LAYER_KEY).agg(
        F.min(F.col("_ok").cast("int")).alias("_all_ok"),
        F.min(F.when(F.col("_ok") & (F.size("_page.features") == 0), F.col("start_index"))).alias("_end_at"))


def refused_layers(pages: DataFrame) -> DataFrame:
    """Layers with a page that does not parse as JSON: they yield no rows."""
    return page_layers(pages).where(F.col("_all_ok") == 0).select(*LAYER_KEY)


def feature_rows(pages: DataFrame) -> DataFrame:
    """One row per feature of every usable page (see module docstring)."""
    layers = page_layers(pages).where(F.col("_all_ok") == 1)
    p = pages.join(layers, LAYER_KEY)
    p = p.where(F.col("_end_at").isNull() | (F.col("start_index") < F.col("_end_at")))
    feats = p.select(*LAYER_KEY, "start_index",
                     F.posexplode(F.from_json("body", PAGE_SCHEMA)["features"]).alias("feature_index", "f"))
    geom = F.col("f.geometry")
    is_point = geom["type"] == "Point"
    coords = F.from_json(geom["coordinates"], "array<double>")
    return feats.select(
        *LAYER_KEY, "start_index", F.col("feature_index").cast("int").alias("feature_index"),
        F.col("f.id").alias("feature_id"),
        geom["type"].alias("geometry_type"),
        F.when(is_point, F.try_element_at(coords, F.lit(1))).alias("x"),
        F.when(is_point, F.try_element_at(coords, F.lit(2))).alias("y"),
        F.col("f.properties.id").alias("prop_id"),
        F.col("f.properties.nom").alias("nom"),
        F.col("f.properties.classe").alias("classe"),
        F.col("f.properties.hauteur").alias("hauteur"),
    )


def json_format(formats: Column) -> Column:
    """First preferred JSON format among advertised ones (trimmed, lower-cased)."""
    adv = F.transform(F.filter(formats, lambda v: v.isNotNull()), lambda v: F.lower(strip_ws(v)))
    out = None
    for f in JSON_FORMATS:
        hit = F.when(F.array_contains(adv, f), F.lit(f))
        out = hit if out is None else F.coalesce(out, hit)
    return out


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded value: space as '+', letters, digits
    and '_.-~' kept, everything else percent-encoded."""
    return F.replace(F.replace(F.url_encode(c), F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def wfs_page_urls(layers: DataFrame) -> DataFrame:
    """One request URL per page of every advertised WFS layer with features."""
    # A layer without a positive page size cannot be paged.
    wfs = layers.where((F.col("protocol") == "WFS") & (F.col("feature_count") > 0) & (F.col("page_size") > 0))
    pages = wfs.select(*LAYER_KEY, "page_size", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("feature_count") - 1, F.col("page_size").cast("long"))).alias("start_index"))
    base = F.substring_index(F.col("service_url"), "?", 1)
    url = F.concat(base, F.lit(f"?SERVICE=WFS&VERSION={WFS_VERSION}&REQUEST=GetFeature&TYPENAMES="),
                   form_encode(F.col("layer")),
                   F.lit("&OUTPUTFORMAT="), form_encode(F.lit(WFS_JSON_FORMAT)),
                   F.lit("&startIndex="), F.col("start_index").cast("string"),
                   F.lit("&count="), F.col("page_size").cast("string"))
    return pages.select(*LAYER_KEY, "start_index", url.alias("url"))

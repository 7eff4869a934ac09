"""Stored features brought to the web map."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions import shapes
from stagecraft.jobs.staged_values import reproject_to_wgs84
from stagecraft.operators.areas import count_points
from stagecraft.session import default_output
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.sources.geopackage_file import read_blob
from stagecraft.tables import read_table

MAP_FEATURES = ("feature_id long, layer string, srid int, reprojected boolean, geometry_type string, vertex_count int, "
                "lon_min double, lat_min double, lon_max double, lat_max double, geometry string")
# Features whose vertices are moved together.
BATCH = 1000


def _on_map(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in MAP_FEATURES.split(", ")]
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            rows, found, srids = [], [], []
            for feature_id, layer, blob in batch.iloc[start:start + BATCH].itertuples(index=False):
                try:
                    srid, wkb = read_blob(bytes(blob))
                    shape = shapes.from_wkb(wkb)
                except ValueError:
                    continue
                if next(shapes.positions(shape), None):
                    rows.append((feature_id, layer))
                    found.append(shape)
                    srids.append(srid)
            shapes.move_to_lonlat(found, srids)
            out = []
            for row, shape, srid in zip(rows, found, srids):
                at = [p[:2] for p in shapes.positions(shape)]
                lons, lats = zip(*at)
                known = srid in shapes.LON_LAT or srid in shapes.PROJECTIONS
                out.append((*row, srid, known, shape["type"].upper(), len(at), min(lons), min(lats), max(lons), max(lats), json.dumps(shape)))
            yield pd.DataFrame(out, columns=columns)


def map_features(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every readable, non-empty feature as GeoJSON with its extent, moved to longitude and latitude.

    Lines and polygons are moved vertex by vertex.  Features in a projection
    that is not known keep their coordinates; they are counted by layer in the
    table ``not_reprojected``, and a warning tells their number.
    """
    warehouse = warehouse or default_output(spark, "map_features", base_dir)
    blobs = read_table(spark, base_dir, "geometry_blobs").where("geom IS NOT NULL").select("feature_id", "layer", "geom")
    root = os.path.join(warehouse, "features")
    write_version(blobs.mapInPandas(_on_map, MAP_FEATURES), root)
    features = read_current(spark, root)
    left = features.where("NOT reprojected").groupBy("layer", "srid").agg(F.count(F.lit(1)).alias("features"))
    write_version(left, os.path.join(warehouse, "not_reprojected"))
    number = read_current(spark, os.path.join(warehouse, "not_reprojected")).agg(F.sum("features")).first()[0]
    if number:
        logging.getLogger(__name__).warning("%d features are in no known projection and keep their coordinates", number)
    return features


def points_per_area(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every polygon on the map, how many staged points lie in it and from how many datasets.

    Areas and points are those with known longitude and latitude.  An area
    without points is listed with zeros.
    """
    areas = (map_features(spark, base_dir, warehouse).where("reprojected AND geometry_type IN ('POLYGON', 'MULTIPOLYGON')")
             .withColumn("shape", F.xxhash64("geometry")))
    key = ["feature_id", "layer", "shape"]
    counted = count_points(areas, reproject_to_wgs84(spark, base_dir).where("reprojected"), key)
    none = F.lit(0).cast("long")
    return (areas.select(*key).join(counted, key, "left")
            .select("feature_id", "layer", F.coalesce("points", none).alias("points"), F.coalesce("datasets", none).alias("datasets")))

"""Whole geometries: parsing, encoding, and moving to longitude and latitude."""

from __future__ import annotations

import json
import math
import os
import random
import struct

import numpy as np
import pytest

from comparisons import data_root
from stagecraft.jobs import map_jobs

VALID = ["POINT (1 2)", "point z(1 2 3)", "POINT EMPTY", "LINESTRING (1 2, 3 4.5)", "POLYGON ((0 0, 0 9, 9 9, 0 0), (1 2, 2 3, 1 3, 1 2))",
         "MULTIPOINT (1 2, (3 4))", "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8, 9 1))", "MULTIPOLYGON (((0 0, 0 9, 9 9, 0 0)))",
         "GEOMETRYCOLLECTION (POINT (1 2), GEOMETRYCOLLECTION (LINESTRING (1 1, 2 2), POLYGON EMPTY))", "GEOMETRYCOLLECTION EMPTY"]
BROKEN = ["", "POINT", "POINT (1)", "POINT (1 2, 3 4)", "LINESTRING (1 1)", "POLYGON ((0 0, 0 9, 9 9, 1 0))", "POLYGON ((0 0, 1 1, 0 0))",
          "GEOMETRYCOLLECTION (LINESTRING (1 1))", "GEOMETRYCOLLECTION (POLYGON ((0 0, 0 9, 9 9, 1 0)))", "POINT (1 2) x", "CIRCLE (1 2)", "POINT (a b)", "POINT (1 2"]


def to_lambert_93(lon: float, lat: float) -> tuple[float, float]:
    """The projection forwards, with the constants published for it."""
    n, c, xs, ys, e = 0.7256077650532670, 11754255.426096, 700000.0, 12655612.049876, 0.08181919104281579
    p = math.radians(lat)
    isometric = math.log(math.tan(math.pi / 4 + p / 2) * ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2))
    r, angle = c * math.exp(-n * isometric), n * math.radians(lon - 3)
    return xs + r * math.sin(angle), ys - r * math.cos(angle)


def test_stored_features(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    total = spark.read.parquet(f"{base}/geometry_blobs.parquet").count()
    got = map_jobs.map_features(spark, base, str(tmp_path)).collect()
    assert 0.8 * total < len(got) < total and len({r["feature_id"] for r in got}) == len(got)
    assert all(-180 <= r["lon_min"] <= r["lon_max"] <= 180 and -90 <= r["lat_min"] <= r["lat_max"] <= 90 for r in got if r["reprojected"])
    assert {r["srid"] for r in got if not r["reprojected"]} == {-1}

"""Points counted by area against a plain version, on shapes made up for the test."""

from __future__ import annotations

import json
import random

import pyarrow as pa

from stagecraft.operators import areas as by_area
from stagecraft.operators.areas import count_points


def crosses_or_touches(ring, x, y):
    """'edge', True inside or False outside, by going round the ring."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (x2 - x1) * (y - y1) == (x - x1) * (y2 - y1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return "edge"
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def holds(polygons, x, y):
    return any(crosses_or_touches(p[0], x, y) and all(crosses_or_touches(hole, x, y) is not True for hole in p[1:]) for p in polygons if p)


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def area(number, polygons):
    at = [v for p in polygons for ring in p for v in ring]
    several = len(polygons) != 1
    text = json.dumps({"type": "MultiPolygon" if several else "Polygon", "coordinates": polygons if several else polygons[0]})
    lons, lats = zip(*at)
    return number, "MULTIPOLYGON" if several else "POLYGON", text, *map(float, (min(lons), min(lats), max(lons), max(lats)))


def test_points_are_counted_by_the_areas_they_lie_in(spark):
    draw = random.Random(8)
    shapes = {
        1: [[square(0, 0, 8), square(2, 2, 4)]],                       # a hole
        2: [[square(0, 0, 2)], [square(1, 1, 3)], []],                 # overlapping polygons, and an empty one
        3: [[square(-170, -80, 340)]],                                 # nearly the whole world
        4: [[[[0, 0], [6, 1], [3, 7]]]],                               # a ring that is not closed
        5: [[square(50, 50, 1)]],                                      # holds nothing
        6: [[square(3, 3, 0)]],                                        # a single place
    }
    for number in range(7, 30):
        x, y, n = draw.uniform(-9, 9), draw.uniform(-9, 9), draw.randint(3, 9)
        shapes[number] = [[[[x + draw.uniform(-4, 4), y + draw.uniform(-4, 4)] for _ in range(n)]]]
    points = [(draw.choice("abc"), float(x), float(y)) for x in range(-1, 10) for y in range(-1, 10)]
    points += [(draw.choice("abcd"), draw.uniform(-10, 10), draw.uniform(-10, 10)) for _ in range(300)]
    points += [points[0]] * 50 + [("a", None, 1.0), (None, 1.5, 1.5)]
    expected = {}
    for number, polygons in shapes.items():
        found = [d for d, x, y in points if x is not None and holds(polygons, x, y)]
        if found:
            expected[number] = len(found), len(set(found) - {None})
    extent = "lon_min double, lat_min double, lon_max double, lat_max double"
    areas = spark.createDataFrame([area(*s) for s in shapes.items()], f"feature_id long, geometry_type string, geometry string, {extent}")
    table = spark.createDataFrame(points, "dataset_id string, lon double, lat double")
    counted = count_points(areas.union(areas.limit(3)), table, ["feature_id"])
    assert {r["feature_id"]: (r["points"], r["datasets"]) for r in counted.collect()} == expected
    assert 5 not in expected and expected[6] == (1, 1)
    assert count_points(areas.limit(0), table, ["feature_id"]).count() == 0
    assert count_points(areas, table.limit(0), ["feature_id"]).count() == 0


def test_an_area_hands_on_one_row_however_many_datasets_it_holds(monkeypatch):
    monkeypatch.setattr(by_area, "POINTS", 7)  # datasets go on from one counted block to the next
    names = [None, None, *sorted(f"d{i % 50}" for i in range(500))]
    place = {"grid": 3, "column": 0, "row": 0, "part": 0}
    number, _, text, west, south, east, north = area(1, [[square(0, 0, 8)]])
    extent = {"lon_min": west, "lat_min": south, "lon_max": east, "lat_max": north}
    rows = [{"feature_id": number, **extent, "geometry": text, **place, "is_point": 0, "dataset_id": None, "lon": None, "lat": None}]
    rows += [{"feature_id": None, **dict.fromkeys(extent), "geometry": None, **place, "is_point": 1, "dataset_id": name, "lon": 1.0 + i % 3, "lat": 2.0}
             for i, name in enumerate(names)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=3)
    counted = [r for b in by_area._count_by_tile(["feature_id"])(iter(batches)) for r in b.to_pylist()]
    assert counted == [{"feature_id": 1, "points": 502, "datasets": 50}]

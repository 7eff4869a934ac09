"""Points counted by the areas they lie in.

Areas of about one size share a grid whose tiles are a few times as wide as
they are, and every area belongs to the one tile that holds its lower left
corner.  A point goes to the tiles whose areas can reach it, mostly one in each
grid.  All points of an area so meet it in one place, sorted by dataset, and
only its totals leave that place, however many points and datasets it holds.

Few areas may cover very many points.  The fewer areas a grid has, the more
parts its points are dealt into by dataset; each part has a copy of the areas.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.session import ship_library

# Finest grid: areas of up to 2^-21 degrees, about five centimetres.
FINEST = -21
# A grid takes areas whose widths differ by up to 2^3 times.
STEP = 3
# Tiles are this many times as wide as a grid's widest areas.
TILE = 4
MAX_PARTS = 256
# Copies made of a grid's areas to deal out the points: so many times all areas, and always this number.
COPIES = 2
FREE_COPIES = 10_000
# Points tested together, and pairs of a point and an edge.
POINTS = 200_000
PAIRS = 2_000_000


def polygons_of(geometry: str) -> list[list[np.ndarray]]:
    """Rings of every polygon of a GeoJSON polygon or multipolygon, the outer one first."""
    shape = json.loads(geometry)
    polygons = [shape["coordinates"]] if shape["type"].upper() == "POLYGON" else shape["coordinates"]
    return [[np.array([v[:2] for v in ring], float).reshape(-1, 2) for ring in rings] for rings in polygons if rings]


def _ring(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which points lie on the ring's edges, and from which a line to the right crosses it an odd number of times."""
    x1, y1 = ring.T
    x2, y2 = np.roll(ring, -1, axis=0).T  # the last vertex leads back to the first
    x, y = x[:, None], y[:, None]
    side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    near = (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
    crossed = ((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))
    return (near & (side == 0)).any(axis=1), crossed.sum(axis=1) % 2 == 1


def lies_in(polygons: list[list[np.ndarray]], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether points are in one of the polygons and not in a hole of that polygon; edges belong to the area."""
    found = np.zeros(len(x), bool)
    step = max(1, PAIRS // max((len(ring) for rings in polygons for ring in rings), default=1))
    for start in range(0, len(x), step):
        block = slice(start, start + step)
        for outer, *holes in polygons:
            on, within = _ring(outer, x[block], y[block])
            inside = on | within
            for hole in holes:
                on, within = _ring(hole, x[block], y[block])
                inside &= on | ~within
            found[block] |= inside
    return found


class _Tile:
    """The areas of one tile with their totals; points come sorted by dataset."""

    def __init__(self):
        self.areas, self.polygons, self.extents = [], [], []
        self.held, self.number, self.dataset = [], 0, None

    def add_areas(self, rows: pa.RecordBatch) -> None:
        self.areas.append(rows)
        self.polygons += map(polygons_of, rows.column("geometry").to_pylist())
        self.extents += zip(*(rows.column(c).to_pylist() for c in ("lon_min", "lat_min", "lon_max", "lat_max")))

    def add_points(self, rows: pa.RecordBatch) -> None:
        if self.areas:
            self.held.append(rows)
            if sum(map(len, self.held)) >= POINTS:
                self.count()

    def _numbers(self, datasets: pa.ChunkedArray) -> np.ndarray:
        """Datasets numbered in their order, also over several calls; -1 for none."""
        coded = datasets.combine_chunks().dictionary_encode()
        names = coded.dictionary.to_pylist()
        first = self.number + (bool(names) and names[0] != self.dataset)
        if names:
            self.number, self.dataset = first + len(names) - 1, names[-1]
        codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        return np.where(codes < 0, -1, codes + first)

    def count(self) -> None:
        if not self.held:
            return
        if not hasattr(self, "points"):
            self.points, self.datasets, self.last = (np.zeros(len(self.polygons), np.int64) for _ in range(3))
        rows = pa.Table.from_batches(self.held)
        self.held = []
        x, y, dataset = rows["lon"].to_numpy(), rows["lat"].to_numpy(), self._numbers(rows["dataset_id"])
        order = np.argsort(x, kind="stable")
        x, y, dataset = x[order], y[order], dataset[order]
        west = np.searchsorted(x, [e[0] for e in self.extents], "left")
        east = np.searchsorted(x, [e[2] for e in self.extents], "right")
        for i in np.flatnonzero(east > west).tolist():
            near = slice(west[i], east[i])
            at = np.flatnonzero((y[near] >= self.extents[i][1]) & (y[near] <= self.extents[i][3])) + west[i]
            at = at[lies_in(self.polygons[i], x[at], y[at])] if len(at) else at
            if len(at):
                self.points[i] += len(at)
                new = np.unique(dataset[at])
                self.datasets[i] += np.count_nonzero(new > self.last[i])
                self.last[i] = max(self.last[i], new[-1])

    def totals(self, key: list[str]) -> Iterator[pa.RecordBatch]:
        self.count()
        if hasattr(self, "points"):
            areas = pa.Table.from_batches(self.areas).select(key)
            counted = areas.append_column("points", pa.array(self.points)).append_column("datasets", pa.array(self.datasets))
            yield from counted.filter(pa.array(self.points > 0)).to_batches()


def _count_by_tile(key: list[str]):
    place = ["grid", "column", "row", "part", "is_point"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, current = _Tile(), None
        for batch in batches:
            if not len(batch):
                continue
            at = np.stack([batch.column(c).cast(pa.int64()).to_numpy(zero_copy_only=False) for c in place])
            starts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for start, end in zip(starts, starts[1:]):
                *where, is_point = at[:, start].tolist()
                if where != current:
                    yield from tile.totals(key)
                    tile, current = _Tile(), where
                (tile.add_points if is_point else tile.add_areas)(batch.slice(start, end - start))
        yield from tile.totals(key)

    return count


def count_points(areas: DataFrame, points: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``points`` and ``datasets`` of every area that holds a point.

    ``areas``: the key, ``geometry_type``, ``geometry`` (GeoJSON) and the extent ``lon_min`` to ``lat_max``;
    ``points``: ``dataset_id``, ``lon``, ``lat``.  Repeated areas count once, repeated points each time.
    """
    ship_library(areas.sparkSession)
    extent = ["lon_min", "lat_min", "lon_max", "lat_max"]
    widest = F.greatest(F.col("lon_max") - F.col("lon_min"), F.col("lat_max") - F.col("lat_min"), F.lit(2.0 ** FINEST))
    areas = (areas.where("geometry_type IN ('POLYGON', 'MULTIPOLYGON')").dropDuplicates(key)
             .withColumn("grid", (F.ceil(F.log2(widest) / STEP) * STEP).cast("int")))
    sizes = {r["grid"]: r["count"] for r in areas.groupBy("grid").count().collect()}  # one row for each size class, at most a few dozen
    copies = max(FREE_COPIES, COPIES * sum(sizes.values()))
    grids = F.array(*(F.struct(F.lit(g).alias("grid"), F.lit(min(MAX_PARTS, max(1, copies // n))).alias("parts")) for g, n in sizes.items()))
    if not sizes:
        grids = F.array().cast("array<struct<grid int, parts int>>")

    def tile(at: Column) -> Column:
        return F.floor(at / (F.pow(F.lit(2.0), F.col("grid")) * TILE))

    def reached(at: str) -> Column:
        """The tile of a place and the one before, if its areas are wide enough."""
        widest = F.pow(F.lit(2.0), F.col("grid")) * (1 + 1e-6)  # the logarithm is rounded
        return F.explode(F.array_distinct(F.array(tile(F.col(at) - widest), tile(F.col(at)))))

    placed = (areas.withColumn("parts", F.element_at(F.map_from_entries(grids), F.col("grid")))
              .select(*key, *extent, "geometry", "grid", tile(F.col("lon_min")).alias("column"), tile(F.col("lat_min")).alias("row"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("is_point")))
    asked = (points.where("lon IS NOT NULL AND lat IS NOT NULL").select("dataset_id", "lon", "lat", F.inline(grids))
             .withColumn("column", reached("lon")).withColumn("row", reached("lat"))
             .withColumn("part", F.pmod(F.hash("dataset_id"), F.col("parts"))).withColumn("is_point", F.lit(1)).drop("parts"))
    place = ["grid", "column", "row", "part"]
    met = (placed.unionByName(asked, allowMissingColumns=True).repartition(*place)
           .sortWithinPartitions(*place, "is_point", "dataset_id"))
    types = areas.select(*key).schema.add("points", "long").add("datasets", "long")
    return met.mapInArrow(_count_by_tile(key), types).groupBy(*key).agg(F.sum("points").alias("points"), F.sum("datasets").alias("datasets"))

"""Zipped shapefile archives: a folder of .zip files, one task per archive.

Archives are listed by Spark and read in ``mapInPandas``, some thousand records
at a time, so an archive may be larger than a task's memory.  The .shp records
give the geometry (type, vertex count, bounding box, point coordinates), the
.dbf table gives the attributes, decoded with the encoding named in the .cpg
file (ISO-8859-1 when there is none).
"""

from __future__ import annotations

import codecs
import io
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.functions.geometry_text import wkt
from stagecraft.session import ship_library

DEFAULT_DBF_ENCODING = "iso-8859-1"
# Records decoded together, and bytes read ahead in each file of an archive.
BATCH_RECORDS = 5000
READ_AHEAD = 1 << 20
SHAPE_TYPES = {0: None, 1: "POINT", 3: "LINESTRING", 5: "POLYGON", 8: "MULTIPOINT",
               11: "POINT", 13: "LINESTRING", 15: "POLYGON", 18: "MULTIPOINT",
               21: "POINT", 23: "LINESTRING", 25: "POLYGON", 28: "MULTIPOINT"}
RECORD_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("record", T.IntegerType()),
    T.StructField("geometry_type", T.StringType()),
    T.StructField("vertex_count", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("minx", T.DoubleType()),
    T.StructField("miny", T.DoubleType()),
    T.StructField("maxx", T.DoubleType()),
    T.StructField("maxy", T.DoubleType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StringType()),
])


def _inside(point, ring) -> bool:
    x, y = point[:2]
    crossed = [(a, b) for a, b in zip(ring, ring[1:]) if (a[1] > y) != (b[1] > y)]
    return sum(x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in crossed) % 2 == 1


def _polygons(rings: list) -> list:
    """Clockwise rings are outlines; every other ring is a hole of the outline around it."""
    def clockwise(ring):
        return sum((b[0] - a[0]) * (b[1] + a[1]) for a, b in zip(ring, ring[1:])) > 0

    polygons = [[r] for r in rings if clockwise(r)]
    for hole in (r for r in rings if not clockwise(r)):
        around = next((p for p in polygons if _inside(hole[0], p[0])), None)
        if around:
            around.append(hole)
        else:
            polygons.append([hole])
    return polygons


def _geometry(body: bytes, kind: str | None, points: list) -> str | None:
    """WKT of a shape record, with its heights if it has any."""
    if not points:
        return None
    code = struct.unpack_from("<i", body, 0)[0]
    if kind == "POINT":
        return wkt({"type": kind, "coordinates": struct.unpack_from("<ddd" if code == 11 else "<dd", body, 4)})
    parts = 0 if kind == "MULTIPOINT" else struct.unpack_from("<i", body, 36)[0]
    if code in (13, 15, 18):
        heights = (40 if kind == "MULTIPOINT" else 44 + 4 * parts) + 16 * len(points) + 16
        points = [(*p, z) for p, z in zip(points, struct.unpack_from(f"<{len(points)}d", body, heights))]
    if kind == "MULTIPOINT":
        return wkt({"type": kind, "coordinates": points})
    starts = [*struct.unpack_from(f"<{parts}i", body, 44), len(points)]
    lines = [points[a:b] for a, b in zip(starts, starts[1:])]
    shapes = _polygons(lines) if kind == "POLYGON" else lines
    return wkt({"type": kind, "coordinates": shapes[0]} if len(shapes) == 1 else {"type": f"MULTI{kind}", "coordinates": shapes})


def _encoding(cpg: str) -> str:
    """Codec for the text of a .cpg file, such as ``UTF-8``, ``1252`` or ``ANSI 1252``."""
    number = re.search(r"(?:^|ansi|cp|windows)[ _-]*([0-9]{3,5})\Z", cpg, re.I)
    for name in (cpg, f"cp{number[1]}" if number else "", f"iso-{cpg}"):
        try:
            return codecs.lookup("utf-8" if name == "cp65001" else name).name
        except LookupError:
            continue
    return DEFAULT_DBF_ENCODING


def _shapes(shp: BinaryIO) -> Iterator[tuple]:
    """(type, points, WKT) per record of a .shp file."""
    shp.read(100)
    while len(head := shp.read(8)) == 8:
        body = shp.read(2 * struct.unpack(">ii", head)[1])
        code = struct.unpack_from("<i", body, 0)[0]
        kind = SHAPE_TYPES.get(code)
        if code == 0:
            points = []
        elif kind == "POINT":
            points = [struct.unpack_from("<dd", body, 4)]
        elif kind == "MULTIPOINT":
            n = struct.unpack_from("<i", body, 36)[0]
            points = [struct.unpack_from("<dd", body, 40 + 16 * i) for i in range(n)]
        else:
            parts, n = struct.unpack_from("<ii", body, 36)
            start = 44 + 4 * parts
            points = [struct.unpack_from("<dd", body, start + 16 * i) for i in range(n)]
        yield kind, points, _geometry(body, kind, points) if kind else None


def _dbf(table: BinaryIO, encoding: str) -> Iterator[dict | None]:
    """Attribute records of a .dbf file, as text; None for deleted ones."""
    head = table.read(32)
    count, header_len, record_len = struct.unpack_from("<IHH", head, 4)
    head += table.read(header_len - 32)
    fields = []
    pos = 32
    while pos < header_len - 1 and head[pos] != 0x0D:
        name = head[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii", errors="replace")
        fields.append((name, head[pos + 16]))
        pos += 32
    for _ in range(count):
        rec = table.read(record_len)
        if not rec or rec[:1] == b"*":
            yield None
            continue
        values, off = {}, 1
        for name, width in fields:
            raw = rec[off:off + width].decode(encoding, errors="replace").strip()
            values[name] = raw if raw != "" else None
            off += width
        yield values


def _layer(archive: zipfile.ZipFile, shp_name: str, path: str) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA`` of one shapefile in an archive."""
    stem = shp_name[:-4]
    lookup = {n.lower(): n for n in archive.namelist()}
    cpg = lookup.get((stem + ".cpg").lower())
    encoding = _encoding(archive.read(cpg).decode("ascii", errors="ignore").strip()) if cpg else DEFAULT_DBF_ENCODING
    dbf = lookup.get((stem + ".dbf").lower())
    table = io.BufferedReader(archive.open(dbf), READ_AHEAD) if dbf else io.BytesIO()
    attributes = _dbf(table, encoding) if dbf else iter(())
    for i, (kind, pts, geometry) in enumerate(_shapes(io.BufferedReader(archive.open(shp_name), READ_AHEAD))):
        xs = [p[0] for p in pts]
        ys = [p[1] for p in pts]
        single = kind == "POINT" and len(pts) == 1
        yield (path, stem.rsplit("/", 1)[-1], i, kind, len(pts),
               xs[0] if single else None, ys[0] if single else None,
               min(xs) if xs else None, min(ys) if ys else None,
               max(xs) if xs else None, max(ys) if ys else None,
               next(attributes, None), geometry)
    while table.read(READ_AHEAD):  # the checksum is compared at the end
        pass


def decode_archive(file: BinaryIO, path: str) -> Iterator[pd.DataFrame]:
    """Records of an open archive, some thousand at a time; none if it is no zip file."""
    try:
        archive = zipfile.ZipFile(file)
    except zipfile.BadZipFile:
        return
    for shp_name in [n for n in archive.namelist() if n.lower().endswith(".shp")]:
        rows = _layer(archive, shp_name, path)
        while part := list(islice(rows, BATCH_RECORDS)):
            yield pd.DataFrame(part, columns=RECORD_SCHEMA.names)


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs

    for batch in batches:
        for path, uri in zip(batch["path"], batch["uri"]):
            fs, name = pafs.FileSystem.from_uri(uri)
            with fs.open_input_file(name) as file:
                yield from decode_archive(file, path)


def read_shapefile_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per shape record of every zipped shapefile under ``path``."""
    ship_library(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return archives.select("path", F.col("_metadata.file_path").alias("uri")).mapInPandas(_decode_files, RECORD_SCHEMA)

"""Records of downloaded files of every supported type, each with its geometry and all its fields as text."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Iterator

import pandas as pd

from stagecraft.functions.geometry_text import wkt
from stagecraft.sources.geopackage_file import feature_rows
from stagecraft.sources.geoparquet import DEFAULT_GEO_SRID, geometry_of_footer
from stagecraft.sources.shapefile import decode_archive

RECORDS = "file_id long, dataset_id string, line_no int, geometry string, srid int, attributes map<string,string>, problem string"
# Rows handed to Spark at once.
BATCH_ROWS = 10_000

Record = tuple[str | None, int | None, dict[str, str | None]]


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.hex()
    return json.dumps(value, ensure_ascii=False, default=str) if isinstance(value, (bool, dict, list)) else str(value)


def _geojson(body: bytes) -> Iterator[Record]:
    try:
        document = json.loads(body)
    except UnicodeDecodeError:
        document = json.loads(body.decode("cp1252", errors="replace"))
    for feature in [document] if document["type"] == "Feature" else document["features"]:
        geometry = feature.get("geometry")
        yield wkt(geometry) if geometry else None, DEFAULT_GEO_SRID, {k: _text(v) for k, v in (feature.get("properties") or {}).items()}


def _parquet(body: bytes) -> Iterator[Record]:
    import pyarrow.parquet as pq

    file = pq.ParquetFile(io.BytesIO(body))
    primary, _, srid = geometry_of_footer(file.metadata.metadata)
    for batch in file.iter_batches(BATCH_ROWS):
        for row in batch.to_pylist():
            yield _text(row.pop(primary, None)), srid, {k: _text(v) for k, v in row.items()}


def _csv(body: bytes) -> Iterator[Record]:
    if body.lstrip()[:9].lower().startswith((b"<!doctype", b"<html")):
        raise ValueError("a web page")
    for encoding in ("utf-16",) if body[:2] in (b"\xff\xfe", b"\xfe\xff") else ("utf-8-sig", "cp1252"):
        try:
            text = body.decode(encoding)
            break
        except UnicodeDecodeError:
            continue
    else:
        text = body.decode(encoding, errors="replace")
    lines = csv.reader(io.StringIO(text, newline=""), delimiter=";" if ";" in text.split("\n", 1)[0] else ",")
    header = next(lines, [])
    for values in filter(None, lines):
        yield None, None, {name: value or None for name, value in zip(header, values + [""] * (len(header) - len(values)))}


def _geopackage(body: bytes) -> Iterator[Record]:
    for geometry, srid, attributes in feature_rows(body):
        yield _text(geometry), srid, {k: _text(v) for k, v in attributes.items()}


def _shapefile(body: bytes) -> Iterator[Record]:
    if not any(name.lower().endswith(".shp") for name in zipfile.ZipFile(io.BytesIO(body)).namelist()):
        raise ValueError("no shapefile in the archive")
    for shapes in decode_archive(io.BytesIO(body), ""):
        for geometry, attributes in zip(shapes["geometry"], shapes["attributes"]):
            yield geometry, None, attributes or {}


READERS = {"csv": _csv, "geojson": _geojson, "json": _geojson, "gpkg": _geopackage, "parquet": _parquet, "shapefile": _shapefile,
           "zip": _shapefile}


def read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``RECORDS`` from files (``file_id``, ``dataset_id``, ``file_type``, ``body``).

    A first row with ``line_no`` 0 stands for the file itself.  A file that
    cannot be read to its end has only that row, with the reason in ``problem``.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        for file_id, dataset_id, kind, body in zip(batch["file_id"], batch["dataset_id"], batch["file_type"], batch["body"]):
            problem, records = None, []
            try:
                records = list(READERS[kind](bytes(body)))
            except Exception as error:  # cut off, or not of the type it claims
                problem = f"unreadable {kind} file: {type(error).__name__}"
            frame = pd.DataFrame([(file_id, dataset_id, 0, None, None, None, problem)], columns=columns)
            yield frame.astype({"srid": "Int32"})
            for start in range(0, len(records), BATCH_ROWS):
                part = records[start:start + BATCH_ROWS]
                frame = pd.DataFrame([(file_id, dataset_id, n, *r, None) for n, r in enumerate(part, start + 1)], columns=columns)
                yield frame.astype({"srid": "Int32"})

"""Staging runs over every kind of source, on rows made up for the test and on the stored downloads."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from comparisons import data_root
from stagecraft.jobs import sources_jobs
from stagecraft.plans import staging_runs
from stagecraft.sinks.tables import read_datasets
from stagecraft.sources.geopackage_file import Tables, feature_rows

DATASET = "dataset_id string, staging_table_name string, source_url string, source_layer string"
FILE = "file_id long, dataset_id string, file_name string, fetched_at timestamp, body binary"
PAGE = "service_url string, layer string, start_index long, body string"
NOON = dt.datetime(2026, 5, 1, 12)


def page(*names):
    return json.dumps({"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": None, "properties": {"nom": n}} for n in names]})


def test_each_source_goes_to_its_reader_and_has_a_run(spark, tmp_path):
    datasets, routes, files = [], [], []

    def dataset(name, route, url=None, layer=None, table="t1", body=None, file_name="x.csv"):
        datasets.append((name, table, url, layer))
        routes.append((name, route))
        if body is not None:
            files.append((len(files), name, file_name, NOON, bytearray(body)))

    dataset("csv", "file", body=b"nom;n\na;1\na;1\n;\n")
    dataset("page", "url", body=b"<html><body>gone</body></html>")
    dataset("sheet", "ftp", body=b"PK", file_name="x.xlsx")
    dataset("cut", "url", body=b'{"features": [', file_name="x.GeoJSON")
    dataset("header", "url", body=b"nom;n\n")
    dataset("nothing", "file")
    dataset("badly named", "file", table="No", body=b"nom\na\n")
    dataset("layer", "api", "http://s", "l")
    dataset("broken layer", "api", "http://s", "broken")
    dataset("no layer", "api", "http://s", "none")
    dataset("table", "database", "db://k/s/t")
    dataset("empty table", "database", "db://k/s/u")
    dataset("no table", "database", "db://k")
    dataset("prefilled", "error")
    files += [(98, "csv", "older.csv", NOON - dt.timedelta(1), bytearray(b"nom\nold\n")), (99, "unknown", "x.csv", NOON, bytearray(b"nom\na\n"))]
    pages = [("http://s", "l", 0, page("a", "b")), ("http://s", "l", 2, page()), ("http://s", "l", 4, page("late")),
             ("http://s", "broken", 0, page("a")), ("http://s", "broken", 1, "{")]
    rows = spark.createDataFrame([("table", 1), ("table", 1), ("no table", 1), ("csv", 1)], "dataset_id string, line_no long")

    def run():
        return {r[0]: tuple(r)[1:] for r in staging_runs.run_staging(
            spark, spark.createDataFrame(datasets, DATASET), spark.createDataFrame(routes, "dataset_id string, route string"),
            spark.createDataFrame(files, FILE), spark.createDataFrame(pages, PAGE), rows, str(tmp_path)).collect()}

    done = run()
    assert {name: n for name, (_, state, n, reason) in done.items() if state == "success" and reason is None} == {
        "csv": 3, "header": 0, "layer": 2, "table": 2, "empty table": 0}
    failed = {name for name, (_, state, n, reason) in done.items() if state == "failed" and n is None and reason}
    assert failed == {"page", "sheet", "cut", "nothing", "badly named", "broken layer", "no layer", "no table", "prefilled"}
    assert {name: route for name, (route, *_) in done.items()} == dict(routes)
    run()  # again: staging is replaced, the history grows
    staged = read_datasets(spark, str(tmp_path / "staging" / "files"))
    assert sorted((r["dataset_id"], r["line_no"], r["attributes"]["nom"]) for r in staged.where("attributes['nom'] IS NOT NULL").collect()) == [("csv", 1, "a"), ("csv", 2, "a")]
    assert spark.read.parquet(str(tmp_path / "run_history" / "*")).count() == 2 * len(datasets)


def plain_count(name: str, body: bytes) -> int | None:
    """Records of a stored download, read without the library."""
    kind = name.rsplit(".", 1)[-1].lower()
    try:
        if kind == "csv":
            text = body.decode("utf-8-sig", errors="replace")
            return sum(1 for _ in csv.reader(io.StringIO(text))) - 1
        if kind in ("json", "geojson"):
            return len(json.loads(body)["features"])
        if kind in ("parquet", "geoparquet"):
            return pq.read_table(io.BytesIO(body)).num_rows
        if kind == "zip":
            archive = zipfile.ZipFile(io.BytesIO(body))
            return int.from_bytes(archive.read(next(n for n in archive.namelist() if n.lower().endswith(".dbf")))[4:8], "little")
    except Exception:
        return None
    return None


def test_stored_downloads_are_counted_whole(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    done = {r["dataset_id"]: r for r in sources_jobs.run_staging(spark, base, str(tmp_path)).collect()}
    assert len(done) == spark.read.parquet(f"{base}/datasets.parquet").count()
    newest = {}
    for f in sorted(spark.read.parquet(f"{base}/source_downloads.parquet").collect(), key=lambda f: (f["fetched_at"], f["file_id"])):
        newest[f["dataset_id"]] = f
    compared = 0
    for name, run in done.items():
        if run["route"] in staging_runs.FILE_ROUTES and name in newest and not newest[name]["file_name"].lower().endswith(".gpkg"):
            if not (run["reason"] or "").startswith("invalid"):
                assert run["row_count"] == plain_count(newest[name]["file_name"], bytes(newest[name]["body"]))
                compared += 1
    assert compared > 10


def test_geopackage_features(spark):
    files = spark.read.parquet(os.path.join(data_root(), "sf0.01", "source_downloads.parquet")).where("lower(file_name) LIKE '%.gpkg'").collect()
    read = 0
    for body in (bytes(f["body"]) for f in files):
        if not body.startswith(b"SQLite"):
            with pytest.raises(ValueError):
                Tables(body)
            continue
        rows = list(feature_rows(body))
        assert rows and all(set(attributes) >= {"nom", "commune", "effectif"} for _, _, attributes in rows)
        assert all(shape is None or shape[0] in (0, 1) for shape, _, _ in rows)
        names = {attributes["nom"].encode() for _, _, attributes in rows if attributes["nom"]}
        assert all(name in body for name in names)
        with pytest.raises(ValueError):
            Tables(body[:-100])
        read += 1
    assert read

"""Table lifecycle, file readers and the row-identifier sink on data built by
the tests."""

from __future__ import annotations

import io
import json
import struct
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stagecraft.sinks.catalog import drop_schema_if_empty, table_exists, write_table
from stagecraft.sinks import tables
from stagecraft.sinks.tables import read_dataset, read_datasets, replace_datasets
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.sources import shapefile
from stagecraft.sources.files import read_csv_text, read_geojson_features
from stagecraft.sources.geoparquet import read_geoparquet
from pyspark.sql import types as T


def test_write_table_modes_and_schema_cleanup(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    assert write_table(df, "org_test", "t1", "fail") == 2
    with pytest.raises(Exception):
        write_table(df, "org_test", "t1", "fail")
    assert write_table(df, "org_test", "t1", "append") == 4
    assert write_table(df, "org_test", "t1", "replace") == 2
    with pytest.raises(ValueError):
        write_table(df.limit(0), "org_test", "t1", "replace")
    assert table_exists(spark, "org_test", "t1")
    assert not drop_schema_if_empty(spark, "org_test")
    spark.sql("DROP TABLE org_test.t1")
    assert drop_schema_if_empty(spark, "org_test")
    assert not drop_schema_if_empty(spark, "staging")
    assert not drop_schema_if_empty(spark, "mairie de `x`")


def test_read_csv_keeps_text_and_encoding(spark, tmp_path):
    p = tmp_path / "in.csv"
    p.write_bytes("nom;ville;x\nCafé;Zürich;1,5\nA;;2\n".encode("cp1252"))
    df = read_csv_text(spark, str(p), ["nom", "ville", "x"], encoding="windows-1252", separator=";")
    assert [tuple(r) for r in df.collect()] == [("Café", "Zürich", "1,5"), ("A", None, "2")]


def test_read_geojson_features(spark, tmp_path):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 7, "geometry": {"type": "Point", "coordinates": [1.5, 2]},
         "properties": {"nom": "x", "hauteur": 3}},
        {"type": "Feature", "geometry": None, "properties": {"nom": None}}]}
    p = tmp_path / "f.geojson"
    p.write_text(json.dumps(doc))
    props = T.StructType([T.StructField("nom", T.StringType()), T.StructField("hauteur", T.DoubleType())])
    rows = read_geojson_features(spark, str(p), props).collect()
    assert rows[0]["feature_id"] == "7" and json.loads(rows[0]["geometry_json"])["coordinates"] == [1.5, 2]
    assert rows[1]["feature_id"] is None and rows[1]["geometry_json"] is None and rows[1]["nom"] is None


def test_datasets_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "store")
    schema = "dataset_id string, v int"
    assert read_datasets(spark, path, schema).count() == 0
    rows = spark.createDataFrame([(f"d{i % 7}", i) for i in range(70)] + [(None, 99)], schema)
    assert replace_datasets(rows, path).count() == 71
    assert sorted(r["v"] for r in read_dataset(spark, path, "d3").collect()) == [i for i in range(70) if i % 7 == 3]
    replace_datasets(spark.createDataFrame([("d3", 1000)], schema), path)
    # A dataset replaced by no rows reads as empty; the others keep theirs.
    replace_datasets(spark.createDataFrame([], schema), path, replaced=spark.createDataFrame([("d5",)], "dataset_id string"))
    left = {(r["dataset_id"], r["v"]) for r in read_datasets(spark, path).collect()}
    assert left == {(f"d{i % 7}", i) for i in range(70) if i % 7 not in (3, 5)} | {("d3", 1000), (None, 99)}
    assert read_dataset(spark, path, "d5").count() == 0
    with pytest.raises(KeyError):
        read_dataset(spark, path, "unknown")


def test_row_ids_are_fixed_by_the_write(spark, tmp_path):
    written = replace_datasets(spark.range(500).selectExpr("'d' AS dataset_id", "id"), str(tmp_path), row_ids="row_id")
    ids = {r["id"]: r["row_id"] for r in written.collect()}
    assert len(set(ids.values())) == 500 and ids == {r["id"]: r["row_id"] for r in read_datasets(spark, str(tmp_path)).collect()}


def test_plain_parquet_keeps_a_column_that_is_geometry_elsewhere(spark, tmp_path):
    geo = {"geo": json.dumps({"primary_column": "mark", "columns": {"mark": {"encoding": "WKB"}}})}
    pq.write_table(pa.table({"id": [1], "mark": [b"\x01"]}).replace_schema_metadata(geo), tmp_path / "a shape.parquet")
    pq.write_table(pa.table({"id": [2], "mark": ["north"]}), tmp_path / "plain.parquet")
    got = {r["id"]: (r["mark"], r["geom"], r["geom_srid"]) for r in read_geoparquet(spark, str(tmp_path)).collect()}
    assert got == {1: (None, bytearray(b"\x01"), 4326), 2: ("north", None, None)}


def test_two_writers_keep_each_others_datasets(spark, tmp_path, monkeypatch):
    """A write that commits while another one is under way is merged, not lost."""
    path = str(tmp_path / "store")
    schema = "dataset_id string, v int"
    replace_datasets(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], schema), path)
    commit, others = tables.write_version, [("b", 2)]

    def late_commit(df, root, after=None):
        if others:
            replace_datasets(spark.createDataFrame([others.pop()], schema), path)
        return commit(df, root, after)

    monkeypatch.setattr(tables, "write_version", late_commit)
    replace_datasets(spark.createDataFrame([("a", 3)], schema), path)
    assert {tuple(r) for r in read_datasets(spark, path).collect()} == {("a", 3), ("b", 2), ("c", 1)}


def test_a_version_built_on_an_older_one_is_refused(spark, tmp_path):
    root = str(tmp_path / "versions")
    for v in (1, 2):
        assert write_version(spark.createDataFrame([(v,)], "v int"), root, after=v - 1) == f"version-{v}"
    assert write_version(spark.createDataFrame([(9,)], "v int"), root, after=1) is None
    assert [r[0] for r in read_current(spark, root).collect()] == [2]
    assert sorted(p.name for p in (tmp_path / "versions").iterdir()) == ["version-1", "version-2"]


def test_shapefile_records_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(shapefile, "BATCH_RECORDS", 2)
    points = [(float(i), -float(i)) for i in range(5)]
    shp = bytes(100) + b"".join(struct.pack(">ii", i, 10) + struct.pack("<idd", 1, *p) for i, p in enumerate(points, 1))
    field = struct.pack("<11sc4xBB14x", b"NAME", b"C", 4, 0)
    dbf = struct.pack("<BBBBIHH20x", 3, 126, 1, 1, 4, 65, 5) + field + b"\r" + b" a   " + b"*b   " + b" c   " + b" d   " + b"\x1a"  # one is deleted, a fifth is missing
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("places.shp", shp)
        zf.writestr("places.dbf", dbf)
    parts = list(shapefile.decode_archive(archive, "places.zip"))
    assert [len(p) for p in parts] == [2, 2, 1]
    rows = [r for p in parts for r in p.itertuples()]
    assert [(r.record, r.x, r.y) for r in rows] == [(i, *p) for i, p in enumerate(points)]
    assert [r.attributes and r.attributes["NAME"] for r in rows] == ["a", None, "c", "d", None]

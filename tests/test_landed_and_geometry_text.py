"""Odd but ordinary inputs: accents late in a file, cut-off files, shapes with very many vertices, near-equal titles."""

from __future__ import annotations

import datetime as dt
import io
import json
import struct
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stagecraft.functions import geometry
from stagecraft.functions.schedule import last_fire, utc_literal
from stagecraft.jobs import sources_jobs
from stagecraft.jobs.naming import allocate_table_names
from stagecraft.sinks.tables import read_datasets
from stagecraft.sources.feature_pages import json_format
from stagecraft.sources.landed import body_encoding, decode_body


def test_encoding_is_decided_on_the_whole_body(spark):
    # File contents made up for the test.
    bodies = {"end": "nom\nAndré".encode("cp1252"), "late": b"nom\n" + b"a" * 300_000 + "é\n".encode("cp1252"),
              "utf8": "nom\nAndré".encode(), "cut": "nom\nAndré".encode("utf-16")[:-1]}
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in bodies.items()], "k string, body binary")
    rows = df.select("k", body_encoding(F.col("body")).alias("e"), decode_body(F.col("body"), body_encoding(F.col("body"))).alias("t"))
    got = {r["k"]: (r["e"], r["t"]) for r in rows.collect()}
    assert got["end"] == ("windows-1252", "nom\nAndré") and got["utf8"] == ("utf-8", "nom\nAndré")
    assert got["late"][0] == "windows-1252" and got["late"][1].endswith("é\n")
    assert got["cut"][0] == "utf-16" and got["cut"][1].startswith("nom\nAndr")


def test_long_shapes_and_collections(spark):
    line = ", ".join(f"{i} {i % 7}" for i in range(20_000))
    ring = ", ".join(f"{i} {i % 7}" for i in range(5_000)) + ", 0 0"
    texts = [f"LINESTRING ({line})", f"POLYGON (({ring}))", f"MULTIPOLYGON ((({ring})), (({ring})))",
             "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (3 4, 5 6))", "GEOMETRYCOLLECTION (POINT (1 2)", "GEOMETRYCOLLECTION EMPTY"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["g"] for r in df.select("i", geometry.geometry_summary(F.col("t")).alias("g")).collect()}
    assert [got[i]["vertex_count"] for i in range(4)] == [20_000, 5_001, 10_002, 3]
    assert (got[3]["minx"], got[3]["maxy"]) == (1.0, 6.0) and got[4] is None and got[5]["vertex_count"] == 0


def test_no_table_name_is_given_twice(spark, tmp_path):
    stem = "abcdefghij" * 6
    titles = [stem[:n] + end for n in range(48, 55) for end in ("", " 1", " 12", " 1 2")] * 2
    rows = [(f"d{i:03}", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), "Org", t) for i, t in enumerate(titles)]
    spark.createDataFrame(rows, "dataset_id string, created_at timestamp, organization string, title string").write.parquet(str(tmp_path / "datasets.parquet"))
    spark.createDataFrame([], "schema_name string, table_name string").write.parquet(str(tmp_path / "table_inventory.parquet"))
    names = [r["table_name"] for r in allocate_table_names(spark, str(tmp_path)).collect() if r["table_name"]]
    assert len(names) >= 40 and len(names) == len(set(names))


def test_times_without_a_zone_are_utc(spark):
    at = utc_literal(dt.datetime(2026, 12, 31, 6))
    assert spark.range(1).select(at.cast("long")).first()[0] == 1798696800
    assert spark.range(1).select(last_fire(F.lit("0 4 * * *"), at).cast("long")).first()[0] == 1798696800 - 7200


def test_white_space_around_advertised_formats(spark):
    df = spark.createDataFrame([(["\n application/json\t"],)], "f array<string>")
    assert df.select(json_format(F.col("f"))).first()[0] == "application/json"


def test_refresh_changes_compare_the_two_newest_files(spark, tmp_path):
    # Made-up downloads of one dataset with three files and one with a single file.
    files = [(1, "d1", 200, 1, "nom,ville\nold,x\n"), (2, "d1", 200, 2, "nom;ville\na;b\na;b\nc;\n"),
             (3, "d1", 200, 2, "ville,nom\nb,a\n,e\n"), (4, "d1", 404, 9, "nom\nz\n"), (5, "d2", 200, 1, "nom\nq\n")]
    (spark.createDataFrame([(*f[:3], dt.datetime(2026, 1, f[3]), f[4].encode()) for f in files],
                           "file_id long, dataset_id string, http_status int, fetched_at timestamp, body binary")
     .write.parquet(str(tmp_path / "landed_files.parquet")))
    got = {(r["dataset_id"], r["change"], r["nom"], r["ville"], r["copies"]) for r in sources_jobs.refresh_changes(spark, str(tmp_path)).collect()}
    assert got == {("d1", "removed", "a", "b", 1), ("d1", "removed", "c", "", 1), ("d1", "added", "e", "", 1)}


def landed(spark, folder, files):
    """Successful downloads (dataset, url, body) as the stored table, numbered from 1."""
    (spark.createDataFrame([(i, d, url, None, 200, bytearray(body)) for i, (d, url, body) in enumerate(files, 1)],
                           "file_id long, dataset_id string, url string, content_type string, http_status int, body binary")
     .write.parquet(str(folder / "landed_files.parquet")))


def test_staged_downloads_keep_late_accents(spark, tmp_path):
    # File contents made up for the test.
    late = b"nom,ville\n" + b"a,b\n" * 70_000 + "René,Orléans\n".encode("cp1252")
    landed(spark, tmp_path, [("late", "http://x/a.csv", late), ("end", "http://x/b.csv", "nom\nAndré".encode("cp1252"))])
    store = str(tmp_path / "store")
    sources_jobs.stage_landed_downloads(spark, str(tmp_path), store).collect()
    names = {r["nom"] for r in read_datasets(spark, store).where("nom <> 'a'").collect()}
    assert names == {"René", "André"}


def zipped_polygon(rings, name):
    """A zipped shapefile of one polygon with one attribute."""
    points = [p for ring in rings for p in ring]
    starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
    record = (struct.pack("<i4d", 5, 0, 0, 0, 0) + struct.pack(f"<ii{len(rings)}i", len(rings), len(points), *starts)
              + b"".join(struct.pack("<dd", *p) for p in points))
    shp = bytes(100) + struct.pack(">ii", 1, len(record) // 2) + record
    dbf = (struct.pack("<BBBBIHH20x", 3, 126, 1, 1, 1, 65, 11) + struct.pack("<11sc4xBB14x", b"nom", b"C", 10, 0) + b"\r"
           + b" " + name.encode("cp1252").ljust(10))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for ending, data in (("shp", shp), ("dbf", dbf), ("cpg", b"ANSI 1252")):
            archive.writestr(f"layer.{ending}", data)
    return out.getvalue()


def test_every_readable_download_is_staged(spark, tmp_path):
    # File contents made up for the test.
    feature = {"type": "Feature", "geometry": {"type": "LineString", "coordinates": [[1, 2], [3, 4.5]]}, "properties": {"nom": "Été", "n": 3}}
    table = pa.table({"nom": ["p", None], "shape": [b"\x01\x02", None]}).replace_schema_metadata(
        {"geo": json.dumps({"primary_column": "shape", "columns": {"shape": {"encoding": "WKB"}}})})
    parquet = io.BytesIO()
    pq.write_table(table, parquet)
    outline, hole = [(0, 0), (0, 9), (9, 9), (0, 0)], [(1, 2), (2, 3), (1, 3), (1, 2)]
    landed(spark, tmp_path, [
        ("d", "http://x/a.csv", b"nom\nc\n"), ("d", "http://x/a.geojson", json.dumps({"type": "FeatureCollection", "features": [feature]}).encode()),
        ("d", "http://x/a.parquet", parquet.getvalue()), ("e", "http://x/a.zip", zipped_polygon([outline, hole], "Forêt")),
        ("e", "http://x/b.parquet", parquet.getvalue()[:50]), ("e", "http://x/b.gpkg", b"SQLite")])
    store = str(tmp_path / "store")
    status = {r["file_id"]: (r["status"], r["rows"]) for r in sources_jobs.stage_landed_downloads(spark, str(tmp_path), store).collect()}
    assert status == {1: ("staged", 1), 2: ("staged", 1), 3: ("staged", 2), 4: ("staged", 1), 5: ("unreadable", 0), 6: ("unreadable", 0)}
    got = {(r["dataset_id"], r["file_id"], r["line_no"]): (r["nom"], r["geometry"]) for r in read_datasets(spark, store).collect()}
    assert got == {("d", 1, 1): ("c", None), ("d", 2, 1): ("Été", "LINESTRING (1 2, 3 4.5)"), ("d", 3, 1): ("p", "0102"), ("d", 3, 2): (None, None),
                   ("e", 4, 1): ("Forêt", "POLYGON ((0.0 0.0, 0.0 9.0, 9.0 9.0, 0.0 0.0), (1.0 2.0, 2.0 3.0, 1.0 3.0, 1.0 2.0))")}

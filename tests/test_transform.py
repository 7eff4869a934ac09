"""The column pipeline on small tables built by the tests (including odd
rows): selection, filters, renames, casts, points and CRS, and the bulk path
agreeing with the single-dataset path."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from stagecraft.functions.config import read_config, saved_srid, shown_name
from stagecraft.functions import values as V
from stagecraft.functions import text as TX
from stagecraft.functions import geometry as G
from stagecraft.functions.geometry import with_geometry
from stagecraft.operators.bulk_transform import final_view
from stagecraft.operators.transform import TransformationError, apply_transformation, rename_simultaneously
from stagecraft.sinks.tables import read_datasets
from stagecraft.tables import OWN_COLUMNS


def column(name, **settings):
    return {"original_name": name, **settings}


def saved(*columns, **projection):
    """A configuration as it is stored and read back."""
    return read_config(json.dumps({"columns": columns, "force_projection": projection or None}))


@pytest.fixture()
def trees(spark):
    """Made-up survey: 7 oaks, 4 limes and a tree of unknown kind."""
    kinds = ["Oak", "lime", "OAK", "oak", None, "Lime", "oak", "oak", "LIME", "Oak", "lime", "oak"]
    return spark.createDataFrame([(100 + i, k, 2.5 * i) for i, k in enumerate(kinds)], "tag long, kind string, height double")


def test_filters_come_before_any_limit(trees):
    limes = apply_transformation(trees, saved(column("tag"), column("kind", filter={"operator": "exactly", "value": "lime"})))
    assert {r["tag"] for r in limes.limit(4).collect()} == {101, 105, 108, 110}


def test_excluded_columns_and_missing_configuration(trees):
    assert apply_transformation(trees, saved(column("height"), column("tag", excluded=True))).columns == ["height"]
    assert apply_transformation(trees, None).columns == trees.columns
    nothing = apply_transformation(trees, saved(*(column(c, excluded=True) for c in trees.columns)))
    assert nothing.columns == [] and nothing.count() == 0


def test_filter_rename_and_cast_together(trees):
    shaped = apply_transformation(trees, saved(
        column("height", new_name="metres", cast_type="text"),
        column("kind", new_name="species", filter={"operator": "starts_with", "value": "o"})))
    assert shaped.dtypes == [("metres", "string"), ("species", "string")]
    assert sorted(r["species"].lower() for r in shaped.collect()) == ["oak"] * 7


def test_wildcards_are_ordinary_and_excluded_filters_are_ignored(spark):
    df = spark.createDataFrame([("5_m", 1), ("5 m", 2), (None, 3), ("5% m", 4)], "label string, n int")
    off = column("n", excluded=True, filter={"operator": "exactly", "value": "77"})
    for value, want in (("_", "5_m"), ("%", "5% m")):
        cfg = saved(column("label", filter={"operator": "contains", "value": value}), off)
        assert [r["label"] for r in apply_transformation(df, cfg).collect()] == [want]


def test_unusable_filters_are_refused(trees):
    for broken in ({"operator": "exactly", "value": ""}, {"operator": "sounds_like", "value": "oak"}):
        with pytest.raises(TransformationError):
            apply_transformation(trees, saved(column("kind", filter=broken)))


def test_points_without_listed_columns(spark):
    df = spark.createDataFrame([("3", "4")], "e string, n string")
    got = apply_transformation(df, saved(type="EPSG:3857", x_column="e", y_column="n")).first()
    assert (got["geom_x"], got["geom_y"], got["geom_srid"]) == (3.0, 4.0, 3857)


def test_swap_rename(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rename_simultaneously(df, {"a": "b", "b": "a"})
    assert out.columns == ["b", "a"] and out.first()["b"] == 1


def test_casts(spark):
    # text, and what it is as a number, as a boolean and as a time
    midday = dt.datetime(2023, 11, 5, 12, 30, 1)
    cases = [("0.25", 0.25, None, None), (" 7 ", 7.0, None, None), ("2e2", 200.0, None, None), ("8f", None, None, None),
             ("NaN", None, None, None), ("-inf", None, None, None), ("TRUE", None, True, None), (" n ", None, False, None),
             ("perhaps", None, None, None), ("2023-11-05", None, None, dt.datetime(2023, 11, 5)),
             ("2023-11-05T12:30:01", None, None, midday), ("2023-11-31", None, None, None), ("", None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", V.to_number(F.col("t")), V.to_boolean(F.col("t")), V.to_timestamp_fixed(F.col("t"))).collect()
    assert [tuple(r) for r in got] == cases


def test_casts_apply_under_the_new_name(spark):
    df = spark.createDataFrame([("12",), ("x",)], "surface string")
    out = apply_transformation(df, saved(column("surface", new_name="area", cast_type="numeric")))
    assert out.dtypes == [("area", "double")] and [r["area"] for r in out.collect()] == [12.0, None]


def test_points_need_both_columns_and_crs_only_relabels(spark):
    df = spark.createDataFrame([("1.0", "48.0"), ("2.0", "n/a"), (None, "3")], "lon string, lat string")
    cfg = saved(column("lon"), column("lat"), type="EPSG:3857", x_column="lon", y_column="lat")
    out = apply_transformation(df, cfg).collect()
    assert [(r["geom_x"], r["geom_y"]) for r in out] == [(1.0, 48.0), (None, None), (None, None)]
    assert {r["geom_srid"] for r in out} == {3857}
    with pytest.raises(TransformationError):
        apply_transformation(df, saved(column("lon"), type="", x_column="lon"))


def test_sanitize_names_and_identifiers(spark):
    titles = ["café_layer", "123456", "@77rivers", "_-_9data", "@@@", "a" * 100, "Zürich - Nord"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    out = [r[0] for r in df.select(TX.sanitize_name(F.col("t"))).collect()]
    assert out == ["cafe_layer", "layer_123456", "layer_77rivers", "layer_9data", "", "a" * 63, "zurich___nord"]
    names = spark.createDataFrame([(n,) for n in ["ok_name", "", "  ", "Bad", "a" * 64, "ok\n", "9x"]], "n string")
    got = [r[0] for r in names.select(TX.identifier_problem(F.col("n"))).collect()]
    assert got == [None, "empty", "empty", "pattern", "too_long", None, "pattern"]


def test_like_pattern_regex():
    assert TX.like_pattern_regex("a%b_c") == r"(?s)^a.*b.c\z"
    assert TX.like_pattern_regex(r"50\%") == r"(?s)^50%\z"


def test_plain_decimal_text(spark):
    vals = [1e7, 9e9, 0.001, 1e-4, -3.0, 0.0, 5910812.131907, 1.5e-7, 123456789.125]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = [r[0] for r in df.select(G.plain_decimal_text(F.col("x"))).collect()]
    assert out == ["10000000", "9000000000", "0.001", "0.0001", "-3", "0", "5910812.131907", "0.00000015",
                   "123456789.125"]


def test_config_json_round_trip(spark):
    text = json.dumps({"columns": [{"original_name": "a", "new_name": "b", "excluded": True,
                                    "filter": {"operator": "contains", "value": "x"}}],
                       "force_projection": {"type": "EPSG:2154", "x_column": "a", "y_column": "c"}})
    cfg = read_config(text)
    assert shown_name(cfg.columns[0]) == "b" and cfg.columns[0].excluded
    assert saved_srid(cfg) == 2154
    assert read_config('{"columns": [') is None


def test_reencode_text(spark):
    from stagecraft.operators.reencode import reencode_utf8_as
    df = spark.createDataFrame([("café",), ("abc",), (None,), ("Zürich €",)], "t string")
    latin = [r[0] for r in df.select(reencode_utf8_as(F.col("t"), "iso-8859-1")).collect()]
    assert latin == ["cafÃ©", "abc", None, "ZÃ¼rich â\x82¬"]
    cp = [r[0] for r in df.select(reencode_utf8_as(F.col("t"), "windows-1252")).collect()]
    assert cp == [v.encode("utf-8").decode("cp1252", errors="replace") if v else v for v in ["café", "abc", None, "Zürich €"]]


def test_bulk_path_shows_a_column_listed_twice(spark, tmp_path):
    # Made-up configuration: one column shown twice, once as text and once as a number.
    cfg = {"columns": [{"original_name": "amount_text", "new_name": "raw"},
                       {"original_name": "amount_text", "new_name": "amount", "cast_type": "numeric"},
                       {"original_name": "x_text", "new_name": "lon"}, {"original_name": "y_text"}],
           "force_projection": {"type": "EPSG:3857", "x_column": "lon", "y_column": "y_text"}}
    datasets = spark.createDataFrame([("d1", json.dumps(cfg))], "dataset_id string, transformation string")
    staged = spark.createDataFrame(
        [("d1", 1, " 12.5 ", "1", "2"), ("d1", 2, "n/a", "x", "3")],
        "dataset_id string, line_no long, amount_text string, x_text string, y_text string")
    for c in OWN_COLUMNS:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(None).cast("long" if c == "code" else "string"))
    from stagecraft.plans.process import process_staged
    status = process_staged(spark, datasets, staged, str(tmp_path / "w")).collect()
    assert [(r["status"], r["final_rows"]) for r in status] == [("ok", 2)]
    final = read_datasets(spark, str(tmp_path / "w" / "final"))
    view = final_view(final, read_config(json.dumps(cfg))).drop("row_id")
    assert view.columns == ["raw", "amount", "lon", "y_text", "geom_x", "geom_y", "geom", "geom_srid"]
    assert "geom" not in final_view(final.where("geom IS NULL"), read_config(json.dumps(cfg))).columns
    view = view.drop("geom")
    single = apply_transformation(staged.select(*OWN_COLUMNS), read_config(json.dumps(cfg)))
    assert sorted(map(tuple, view.collect()), key=repr) == sorted(map(tuple, single.select(*view.columns).collect()), key=repr)


def staged_rows(spark, rows, **columns):
    """Made-up staged rows: dataset, line and the given own columns; the others are null."""
    names = ["dataset_id", "line_no", *columns["names"]]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'line_no' else 'string'}" for n in names))
    return df.select("*", *[F.lit(None).cast("long" if c == "code" else "string").alias(c) for c in OWN_COLUMNS if c not in names])


def test_a_second_run_counts_its_own_rows_and_refuses_bad_configurations(spark, tmp_path):
    from stagecraft.plans.process import process_staged
    keep = {"columns": [{"original_name": "city", "filter": {"operator": "exactly", "value": "Brest"}}]}
    twice = {"columns": [{"original_name": "city"}, {"original_name": "name", "new_name": "city"}]}
    datasets = spark.createDataFrame([("a", json.dumps(keep)), ("b", json.dumps(twice)),
                                      ("c", '{"force_projection": {"type": "Lambert"}}')], "dataset_id string, transformation string")
    first = staged_rows(spark, [("a", 1, "Brest"), ("a", 2, "Brest"), ("b", 1, "Brest"), ("c", 1, "Brest")], names=["city"])
    second = staged_rows(spark, [("a", 1, "Nantes")], names=["city"])

    def run(staged):
        return {r["dataset_id"]: (r["status"], r["reason"], r["final_rows"])
                for r in process_staged(spark, datasets, staged, str(tmp_path)).collect()}

    refused = {"b": ("error", "column_names", 0), "c": ("error", "crs", 0)}
    assert run(first) == {"a": ("ok", None, 2), **refused}
    assert run(second) == {"a": ("error", "no_rows", 0), **refused}
    assert read_datasets(spark, str(tmp_path / "final")).count() == 2  # the earlier table stays


def test_members_of_collections_are_checked(spark):
    texts = {"GEOMETRYCOLLECTION (LINESTRING (1 1))": None, "geometrycollection (POLYGON ((0 0, 0 9, 9 9, 1 0)))": None,
             "GEOMETRYCOLLECTION (POINT (1 2), GEOMETRYCOLLECTION (LINESTRING (3 4, 5 6)))": ("GEOMETRYCOLLECTION", 3)}
    df = spark.createDataFrame([(t,) for t in texts], "geom_text string")
    got = {r["geom_text"]: r["g"] and (r["g"]["geometry_type"], r["g"]["vertex_count"]) for r in with_geometry(df).collect()}
    assert got == texts

"""What is refused, and what stays as it is: appends, previews, schemas, table names; on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stagecraft.jobs import access, naming
from stagecraft.plans.process import append_geometry_rows, process_staged
from stagecraft.sinks.catalog import ensure_schema, schema_exists
from stagecraft.sinks.tables import read_datasets
from stagecraft.sinks.versioned import read_current, write_version
from stagecraft.tables import OWN_COLUMNS

STAGED = "dataset_id string, line_no long, name string, city string, geom_text string, x_text string, y_text string"
SAVED = "dataset_id string, transformation string"


def staged_rows(spark, rows):
    df = spark.createDataFrame(rows, STAGED)
    rest = [F.lit(None).cast("long" if c == "code" else "string").alias(c) for c in OWN_COLUMNS if c not in df.columns]
    return df.select("*", *rest)


def saved(columns, **projection):
    return json.dumps({"columns": columns, "force_projection": projection or None})


def test_rows_in_another_crs_are_not_appended(spark, tmp_path):
    datasets = spark.createDataFrame([("same", None), ("other", saved([], type="EPSG:3857")), ("plain", None), ("none", None)], SAVED)
    staged = staged_rows(spark, [("same", 1, "a", "x", "POINT (1 2)", None, None), ("other", 1, "b", "x", "POINT (3 4)", None, None),
                                 ("plain", 1, "c", "x", None, None, None)])
    process_staged(spark, datasets, staged, str(tmp_path))
    more = staged_rows(spark, [(d, 9, "new", "x", "POINT (5 6)", None, None) for d in ("same", "same", "other", "plain", "none")])
    result = {r["dataset_id"]: tuple(r[1:]) for r in append_geometry_rows(spark, datasets, more, 4326, str(tmp_path)).collect()}
    assert result == {"same": (4326, 4326, 2, 2, "append"), "other": (3857, 4326, 1, 0, "refused"), "plain": (None, 4326, 1, 1, "append")}
    final = read_datasets(spark, str(tmp_path / "final"))
    assert sorted((r["dataset_id"], r["line_no"]) for r in final.collect()) == [
        ("other", 1), ("plain", 1), ("plain", 9), ("same", 1), ("same", 9), ("same", 9)]
    assert final.select("row_id").distinct().count() == 6
    process_staged(spark, datasets, staged, str(tmp_path))  # a replacement also removes what was appended
    assert read_datasets(spark, str(tmp_path / "final")).count() == 3


def test_only_empty_schemas_are_dropped(spark, tmp_path):
    spark.createDataFrame([("Gone_Org",), ("kept_org",)], "organization string").write.parquet(str(tmp_path / "datasets.parquet"))
    spark.createDataFrame([("kept_org", "t")], "schema_name string, table_name string").write.parquet(str(tmp_path / "table_inventory.parquet"))
    for schema in ("gone_org", "kept_org", "unrelated"):
        ensure_schema(spark, schema)
    assert {r["schema_name"]: r["drop"] for r in naming.drop_empty_schemas(spark, str(tmp_path)).collect()} == {"gone_org": True, "kept_org": False}
    assert [schema_exists(spark, s) for s in ("gone_org", "kept_org", "unrelated")] == [False, True, True]


def test_new_staging_names_are_free(spark, tmp_path):
    day = dt.datetime(2026, 1, 2)
    datasets = [("d1", "org", "stg_d1_f7", None, None, None), ("d2", "org", "old", None, None, None), ("d3", "org", None, None, None, None)]
    spark.createDataFrame(datasets, "dataset_id string, organization string, staging_table_name string, source_url string, transformation string, "
                          "last_retrieval_at timestamp").write.parquet(str(tmp_path / "datasets.parquet"))
    taken = [("staging", n, day) for n in ("stg_d1_f7", "stg_d1_f7_r", "stg_d1_f7_r4", "stg_d2_f8", "old")]
    spark.createDataFrame(taken, "schema_name string, table_name string, created_at timestamp").write.parquet(str(tmp_path / "table_inventory.parquet"))
    files = [(7, "d1", 200, day, "http://a", bytearray(b"nom\nx\n")), (8, "d2", 200, day, "http://b", bytearray(b"nom\ny\n")),
             (9, "d3", 200, day, "http://c", bytearray(b"nom\nz\n"))]
    spark.createDataFrame(files, "file_id long, dataset_id string, http_status int, fetched_at timestamp, url string, body binary") \
        .write.parquet(str(tmp_path / "landed_files.parquet"))
    named = {r["dataset_id"]: r["staging_table_name"] for r in naming.restage_dataset(spark, str(tmp_path), str(tmp_path / "w")).collect()}
    assert named == {"d1": "stg_d1_f7_r5", "d2": "stg_d2_f8_r", "d3": "stg_d3_f9"}


def test_access_of_people_without_roles_and_datasets_without_owner(spark, tmp_path):
    tables = {
        "rule_requests": ([("1", "d1", "ann"), ("2", "d2", "root"), ("3", "d1", "nobody"), ("4", "gone", "root")],
                          "request_id string, dataset_id string, requested_by string"),
        "people": ([("ann", None), ("root", ["ROLE_SUPERUSER"])], "username string, roles array<string>"),
        "datasets": ([("d1", "ann"), ("d2", None)], "dataset_id string, owner string"),
        "access_rules": ([], "dataset_id string, rule_type string, group_or_role string, rule_value string"),
        "console_groups": ([], "kind string, name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r["request_id"]: r["access"] for r in access.access_audit(spark, str(tmp_path)).collect()} == {
        "1": "OWNER", "2": "ADMIN", "3": None, "4": None}


def test_catalog_pages_follow_each_other(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    rows = [(f"d{i:03}", None if i % 50 == 0 else start + dt.timedelta(days=i // 3), "org", "empty" if i % 4 else "file", None, None) for i in range(330)]
    spark.createDataFrame(rows, "dataset_id string, created_at timestamp, organization string, source_import_type string, staging_table_name string, "
                          "final_table_name string").write.parquet(str(tmp_path / "datasets.parquet"))
    spark.createDataFrame([], "schema_name string, table_name string").write.parquet(str(tmp_path / "table_inventory.parquet"))
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or start).timestamp(), r[0]))
    expected = [(i, r[0]) for i, r in enumerate(ordered) if r[3] == "empty"]
    seen, offset = [], 0
    while offset is not None:
        page = sorted(access.catalog_page(spark, str(tmp_path), offset).collect(), key=lambda r: r["raw_index"])
        seen += [(r["raw_index"], r["dataset_id"]) for r in page]
        assert {r["has_more"] for r in page} == {page[0]["next_offset"] is not None}
        offset = page[0]["next_offset"]
    assert seen == expected
    assert access.catalog_page(spark, str(tmp_path), 1000).count() == 0


def test_an_incomplete_version_is_passed_over(spark, tmp_path):
    root = str(tmp_path / "t")
    write_version(spark.range(1), root)
    os.makedirs(os.path.join(root, "version-2"))
    assert write_version(spark.range(2), root, after=1) == "version-3"
    assert write_version(spark.range(5), root, after=1) is None
    assert read_current(spark, root).count() == 2

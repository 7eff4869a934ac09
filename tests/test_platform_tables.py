"""Jobs that change the catalog all change one catalog, and each result follows from the stored tables."""

from __future__ import annotations

import os

import pytest

from comparisons import data_root
from stagecraft.jobs import  platform_jobs


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def stored(spark, base):
    names = ("datasets", "people", "access_rules", "dag_runs", "table_inventory")
    return {n: [r.asDict() for r in spark.read.parquet(f"{base}/{n}.parquet").collect()] for n in names}


def by_id(rows):
    return {r["dataset_id"]: r.asDict() for r in rows.collect()}


def test_metadata_records(spark, base, stored, tmp_path):
    got = by_id(platform_jobs.metadata_records(spark, base, warehouse=str(tmp_path)))
    people = {p["username"]: p for p in stored["people"]}
    server = "https://maps.example.test/geoserver"
    for d in stored["datasets"]:
        if d["final_table_name"] is None or d["metadata_id"] is not None:
            assert d["dataset_id"] not in got
            continue
        r, owner = got[d["dataset_id"]], people.get(d["owner"], {})
        name = " ".join(filter(None, ((owner.get(c) or "").strip() for c in ("first_name", "last_name"))))
        w, t = d["organization"].lower(), d["final_table_name"]
        assert (r["title"], r["contact_name"]) == (d["title"] or "Untitled Dataset", name or d["owner"])
        assert (r["contact_email"], r["organization"]) == (owner.get("email") or None, d["organization"])
        assert r["creation_date"] == d["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        assert r["publication_date"] == (d["last_retrieval_at"].strftime("%Y-%m-%dT%H:%M:%SZ") if d["last_retrieval_at"] else "2027-01-01T00:00:00Z")
        assert r["ogcfeatures"] == f"{server}/ogc/features/v1/collections/{w}:{t}?f=json"
        assert (r["wms"], r["wfs"]) in ((f"{server}/{w}/wms", f"{server}/{w}/wfs"), (None, None))
        assert r["lineage"] == f"Imported from staging table {d['staging_table_name']}"

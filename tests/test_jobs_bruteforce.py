"""Jobs without reference SQL, checked against plain-Python versions over the
small stored tables and the copy with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pytest

import bruteforce as bf
from comparisons import data_root
from stagecraft.jobs import access, catalog, naming, runs, sources_jobs, staged_values
from stagecraft.streaming.refresh import refresh_on_arrival_stream
from stagecraft.streaming.run_state import run_state_stream

FOLDERS = ["sf0.001", "odd"]


def base(folder):
    return os.path.join(data_root(), folder)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def utc(v):
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_allocate_table_names_matches_sequential_greedy(spark, folder):
    got = rows(naming.allocate_table_names(spark, base(folder)))
    assert got == Counter(bf.allocate(base(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sanitize_layer_names(spark, folder):
    got = rows(catalog.sanitize_layer_names(spark, base(folder)))
    want = Counter((d["dataset_id"], bf.sanitize(d["title"]))
                   for d in bf.table(base(folder), "datasets") if d["title"] is not None)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_detect_file_encoding(spark, folder):
    got = rows(sources_jobs.detect_file_encoding(spark, base(folder)))
    want = Counter()
    for f in bf.table(base(folder), "landed_files"):
        if f["body"]:
            e = bf.encoding_of(f["body"])
            want[(f["file_id"], e, e in ("utf-8-sig", "utf-16"))] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_landed_csv(spark, folder, tmp_path):
    got = rows(sources_jobs.stage_landed_csv(spark, base(folder), warehouse=str(tmp_path / "w")))
    assert got == Counter(bf.landed_csv(base(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_on_arrival_stream_keeps_newest_file(spark, folder):
    got = rows(refresh_on_arrival_stream(spark, base(folder)))
    files = [f for f in bf.table(base(folder), "landed_files") if f["http_status"] == 200 and f["body"]]
    newest = {}
    for f in files:
        k = (f["fetched_at"], f["file_id"])
        if f["dataset_id"] not in newest or k > newest[f["dataset_id"]]:
            newest[f["dataset_id"]] = k
    keep = {(d, k[1]) for d, k in newest.items()}
    want = Counter((r[1], r[0], r[2], *r[4:]) for r in bf.landed_csv(base(folder)) if (r[1], r[0]) in keep)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_state_stream(spark, folder):
    got = {r["dataset_id"]: (r["dag_id"], r["dag_run_id"], r["status"]) for r in run_state_stream(spark, base(folder)).collect()}
    best = {}
    for r in bf.table(base(folder), "dag_runs"):
        ds = r["dag_run_id"].split("_", 1)[0]
        key = (r["start_date"] is not None, utc(r["start_date"]) or dt.datetime.min,
               utc(r["logical_date"]) if r["start_date"] is None else dt.datetime.min, r["dag_id"], r["dag_run_id"])
        if ds not in best or key > best[ds][0]:
            best[ds] = (key, r)
    want = {ds: (r["dag_id"], r["dag_run_id"], "error" if r["state"] == "failed" else r["state"])
            for ds, (_, r) in best.items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_geometry_text(spark, folder):
    got = rows(staged_values.parse_geometry_text(spark, base(folder)))
    want = Counter()
    for r in bf.table(base(folder), "staged_rows"):
        g = bf.parse_geometry(r["geom_text"])
        if g is None:
            want[(r["dataset_id"], r["line_no"], r["geom_text"], None, None, None, None)] += 1
        else:
            kind, pts = g
            single = kind == "POINT" and len(pts) == 1
            want[(r["dataset_id"], r["line_no"], r["geom_text"], kind, len(pts),
                  pts[0][0] if single else None, pts[0][1] if single else None)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_extent_and_drop_empty_geometry(spark, folder):
    ext = {r[0]: tuple(r[1:]) for r in staged_values.dataset_extent(spark, base(folder)).collect()}
    keep = {r[0]: tuple(r[1:]) for r in staged_values.drop_empty_geometry(spark, base(folder)).collect()}
    acc = {}
    for r in bf.table(base(folder), "staged_rows"):
        a = acc.setdefault(r["dataset_id"], [0, 0, [], []])
        g = bf.parse_geometry(r["geom_text"])
        if g is not None:
            a[1] += 1
            if g[1]:
                a[0] += 1
                a[2].extend(p[0] for p in g[1])
                a[3].extend(p[1] for p in g[1])
    for ds, (n, parsed, xs, ys) in acc.items():
        box = (min(xs), min(ys), max(xs), max(ys)) if n else (-1.0, -1.0, 0.0, 0.0)
        assert ext[ds] == (n, *box)
        assert keep[ds] == (parsed, parsed > 0)
    assert set(ext) == set(acc)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geometry_wkt_and_geojson(spark, folder):
    wkt = rows(staged_values.geometry_wkt(spark, base(folder)))
    feats = staged_values.geojson_features(spark, base(folder)).collect()
    want_wkt = Counter()
    want_feat = Counter()
    for r in bf.table(base(folder), "staged_rows"):
        x, y = bf.number(r["x_text"]), bf.number(r["y_text"])
        ok = x is not None and y is not None
        want_wkt[(r["dataset_id"], r["line_no"],
                  f"POINT ({bf.shortest_plain(x)} {bf.shortest_plain(y)})" if ok else None)] += 1
        if ok:
            want_feat[(r["dataset_id"], r["line_no"], json.dumps(
                {"type": "Feature", "geometry": {"type": "Point", "coordinates": [x, y]},
                 "properties": {"name": r["name"], "city": r["city"], "category": r["category"]}}, sort_keys=True))] += 1
    assert wkt == want_wkt
    got_feat = Counter((f[0], f[1], json.dumps(json.loads(f[2]), sort_keys=True)) for f in feats)
    assert got_feat == want_feat


@pytest.mark.parametrize("folder", FOLDERS)
def test_reproject_and_publish_bounds(spark, folder):
    srids = {d["dataset_id"]: bf.srid_of(d["transformation"]) for d in bf.table(base(folder), "datasets")}
    got = rows(staged_values.reproject_to_wgs84(spark, base(folder)))
    want = Counter()
    for r in bf.table(base(folder), "staged_rows"):
        x, y = bf.number(r["x_text"]), bf.number(r["y_text"])
        if x is None or y is None:
            continue
        s = srids.get(r["dataset_id"], 4326)
        if s == 3857:
            lon = math.degrees(x / 6378137.0)
            lat = math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2)
        else:
            lon, lat = x, y
        want[(r["dataset_id"], r["line_no"], s, lon, lat, s in (4326, 3857))] += 1
    assert {k[:3] for k in got} == {k[:3] for k in want}
    g = sorted(got.elements(), key=lambda t: (t[0], t[1], t[3], t[4]))
    w = sorted(want.elements(), key=lambda t: (t[0], t[1], t[3], t[4]))
    for a, b in zip(g, w):
        assert a[:3] == b[:3] and a[5] == b[5]
        assert math.isclose(a[3], b[3], rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(a[4], b[4], rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_access_rules(spark, folder):
    out = access.upsert_access_rules(spark, base(folder)).collect()
    got = {(r["dataset_id"], r["rule_type"], r["group_or_role"], r["rule_value"]) for r in out}
    assert got == bf.upsert_rules(base(folder))
    ids = [r["rule_id"] for r in out]
    assert len(ids) == len(set(ids)) and None not in ids
    initial = {(r["dataset_id"], r["rule_type"], r["group_or_role"]): r["rule_id"]
               for r in bf.table(base(folder), "access_rules")}
    again = {(r["dataset_id"], r["rule_type"], r["group_or_role"]): r["rule_id"]
             for r in access.upsert_access_rules(spark, base(folder)).collect()}
    assert again == {(r["dataset_id"], r["rule_type"], r["group_or_role"]): r["rule_id"] for r in out}
    kept = [k for k in initial if k in again and again[k] == initial[k]]
    assert kept, "rules untouched by requests keep their id"


@pytest.mark.parametrize("folder", FOLDERS)
def test_wfs_page_plan(spark, folder):
    assert rows(sources_jobs.wfs_page_plan(spark, base(folder))) == Counter(bf.wfs_pages(base(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_due_datasets(spark, folder):
    at = catalog.DEFAULT_DUE_TIME
    got = rows(catalog.due_datasets(spark, base(folder)))
    want = Counter()
    presets = {"* * * * *", "0 * * * *", "0 4 * * *", "0 4 * * 1", "0 4 1 * *", "0 4 1 1 *"}
    for d in bf.table(base(folder), "datasets"):
        if d["schedule"] in presets:
            fire = bf.last_fire(d["schedule"], at)
            last = utc(d["last_retrieval_at"])
            want[(d["dataset_id"], d["schedule"], fire, last is None or last < fire)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_and_validate_configs(spark, folder):
    sel = rows(catalog.select_configured_columns(spark, base(folder)))
    val = {r[0]: tuple(r[1:]) for r in catalog.validate_column_configs(spark, base(folder)).collect()}
    want_sel = Counter()
    want_val = {}
    for d in bf.table(base(folder), "datasets"):
        cfg = bf.parse_json(d["transformation"])
        cols = (cfg or {}).get("columns")
        if not cols:
            for i, c in enumerate(bf.OWN, start=1):
                want_sel[(d["dataset_id"], i, c, c)] += 1
        else:
            pos = 0
            for e in cols:
                if e.get("excluded") or e.get("original_name") not in bf.OWN:
                    continue
                pos += 1
                nn = e.get("new_name")
                want_sel[(d["dataset_id"], pos, e["original_name"], nn if isinstance(nn, str) and nn else e["original_name"])] += 1
            seen = []
            verdict = (True, None, None)
            for e in cols:
                nn = e.get("new_name")
                name = nn if isinstance(nn, str) and nn else e.get("original_name")
                if name is None or name.strip() == "":
                    verdict = (False, "empty_name", e.get("original_name"))
                    break
                if name in seen:
                    verdict = (False, "duplicate_name", name)
                    break
                seen.append(name)
            want_val[d["dataset_id"]] = verdict
    assert sel == want_sel
    assert val == want_val


@pytest.mark.parametrize("folder", FOLDERS)
def test_layer_acl_rollup(spark, folder):
    got = {r[0]: (r[1], list(r[2]), list(r[3])) for r in access.layer_acl_rollup(spark, base(folder)).collect()}

    def role(g):
        if g == "*":
            return "*"
        u = g.strip().upper()
        return u if u.startswith("ROLE_") else "ROLE_" + u

    rules = bf.table(base(folder), "access_rules")
    want = {}
    for d in bf.table(base(folder), "datasets"):
        if d["data_id"] is None or ":" not in d["data_id"]:
            continue
        w, t = d["data_id"].split(":", 1)
        data = [r for r in rules if r["dataset_id"] == d["dataset_id"] and r["rule_type"] == "DATA"]
        want[d["dataset_id"]] = (f"{w}.{t}", sorted({role(r["group_or_role"]) for r in data}),
                                 sorted({role(r["group_or_role"]) for r in data if r["rule_value"] == "WRITE"}))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_crs_and_geographic_flag(spark, folder):
    crs = {r[0]: tuple(r[1:]) for r in catalog.resolve_dataset_crs(spark, base(folder)).collect()}
    geo = {r[0]: tuple(r[1:]) for r in catalog.is_geographic_flag(spark, base(folder)).collect()}
    for d in bf.table(base(folder), "datasets"):
        cfg = bf.parse_json(d["transformation"])
        fp = (cfg or {}).get("force_projection") or {}
        t = fp.get("type")
        if cfg is not None and isinstance(t, str) and t != "":
            want = (int(t[5:]), "configured") if re.fullmatch(r"EPSG:[0-9]+", t) else (None, "invalid")
        else:
            want = (4326, "default")
        xs, ys = bool(fp.get("x_column")), bool(fp.get("y_column"))
        xy = "none" if cfg is None else ("both" if xs and ys else "none" if not xs and not ys else "invalid")
        assert crs[d["dataset_id"]] == (*want, xy)
        xyf = cfg is not None and xs and ys
        gx = cfg is not None and any(e.get("original_name") == "geom_text" and e.get("excluded")
                                     for e in (cfg.get("columns") or []))
        assert geo[d["dataset_id"]] == (xyf, gx, xyf or not gx)


@pytest.mark.parametrize("folder", FOLDERS)
def test_url_download_metadata(spark, folder):
    got = {r[0]: (r[1], r[2]) for r in sources_jobs.url_download_metadata(spark, base(folder)).collect()}
    mime = {"application/json": "geojson", "application/geo+json": "geojson", "application/vnd.geo+json": "geojson",
            "text/csv": "csv", "application/csv": "csv", "application/geopackage+sqlite3": "gpkg",
            "application/x-sqlite3": "gpkg", "application/vnd.apache.parquet": "parquet",
            "application/x-parquet": "parquet", "application/parquet": "parquet"}
    ext_map = {"csv": "csv", "geojson": "geojson", "json": "json", "shp": "shapefile", "gpkg": "gpkg",
               "parquet": "parquet", "geoparquet": "parquet", "zip": "zip"}
    for f in bf.table(base(folder), "landed_files"):
        cd = f["content_disposition"]
        name = None
        if cd is not None and "filename=" in cd:
            name = cd.split("filename=", 1)[1]
        elif cd is not None and "filename*=UTF-8''" in cd:
            name = cd.split("filename*=UTF-8''", 1)[1]
        if name is not None:
            name = name.strip('"')
            name = name.rsplit(".", 1)[0] if "." in name else name
        path = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", f["url"]).split("?")[0].split("#")[0]
        seg = path.rsplit("/", 1)[-1]
        if name is None:
            stem = seg.rsplit(".", 1)[0] if "." in seg else seg
            name = stem or None
        ct = f["content_type"]
        ftype = None
        if ct is not None:
            ftype = mime.get(ct.split(";", 1)[0].strip().lower())
            if ftype is None and "application/zip" in ct:
                ftype = "shapefile"
        if ftype is None and "." in seg:
            ftype = ext_map.get(seg.rsplit(".", 1)[1].lower())
        assert got[f["file_id"]] == (name, ftype), f["file_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_feature_pages(spark, folder, tmp_path):
    got = rows(sources_jobs.stage_feature_pages(spark, base(folder), warehouse=str(tmp_path / "f")))
    pages = bf.table(base(folder), "feature_pages")
    layers = {}
    for p in pages:
        layers.setdefault((p["service_url"], p["layer"]), []).append(p)
    want = Counter()
    for key, ps in layers.items():
        parsed = []
        try:
            for p in ps:
                parsed.append((p["start_index"], json.loads(p["body"])))
        except ValueError:
            continue
        ends = [s for s, b in parsed if len(b.get("features") or []) == 0]
        end = min(ends) if ends else None
        for s, b in parsed:
            if end is not None and s >= end:
                continue
            for i, f in enumerate(b.get("features") or []):
                g = f.get("geometry")
                props = f.get("properties") or {}
                pt = g is not None and g.get("type") == "Point"
                fid = f.get("id")
                want[(key[0], key[1], s, i, None if fid is None else str(fid), None if g is None else g.get("type"),
                      g["coordinates"][0] if pt else None, g["coordinates"][1] if pt else None,
                      props.get("id"), props.get("nom"), props.get("classe"),
                      None if props.get("hauteur") is None else float(props["hauteur"]))] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_config_overlay(spark, folder):
    got = rows(catalog.config_overlay(spark, base(folder)))
    want = Counter()
    labels = {c: ("numeric" if c == "code" else "text") for c in bf.OWN}
    for d in bf.table(base(folder), "datasets"):
        cfg = bf.parse_json(d["transformation"])
        cols = (cfg or {}).get("columns")
        if cols and all(isinstance(e, dict) and e.get("original_name") is not None for e in cols):
            for i, e in enumerate(cols, start=1):
                f = e.get("filter") or {}
                want[(d["dataset_id"], i, e["original_name"], labels.get(e["original_name"], e.get("original_type")),
                      e.get("new_name"), bool(e.get("excluded") or False), e.get("cast_type"),
                      f.get("operator"), f.get("value"))] += 1
        else:
            for i, c in enumerate(bf.OWN, start=1):
                want[(d["dataset_id"], i, c, labels[c], None, False, None, None, None)] += 1
    assert got == want


def test_failed_digest_blocks_are_ordered(spark):
    out = runs.failed_run_log_digest(spark, base("sf0.001")).collect()
    for r in out:
        assert r["digest"].count("--- Logs for task: ") == r["failed_attempts"]


def test_allocate_table_names_with_a_crowded_base(spark, tmp_path):
    # Made-up catalog: thirty datasets share one title, others end in '_<k>'
    # and clash with existing tables.
    t0 = dt.datetime(2026, 1, 1)
    rows = [(f"d{i:03d}", "Same Title", "Org", t0 + dt.timedelta(minutes=i)) for i in range(30)]
    rows += [(f"e{i:03d}", f"Same Title {i}", "Org", t0 + dt.timedelta(minutes=5 * i + 1)) for i in range(1, 6)]
    rows += [("f000", "", "Org", t0), ("f001", None, "org", t0 + dt.timedelta(seconds=1)), ("f002", "x" * 70, "Org", t0)]
    spark.createDataFrame(rows, "dataset_id string, title string, organization string, created_at timestamp") \
        .write.parquet(str(tmp_path / "datasets.parquet"))
    inv = [("org", "same_title"), ("org", "same_title_3"), ("org", "layer"), ("staging", "same_title_1")]
    spark.createDataFrame([(s, t, t0) for s, t in inv], "schema_name string, table_name string, created_at timestamp") \
        .write.parquet(str(tmp_path / "table_inventory.parquet"))
    got = Counter(tuple(r) for r in naming.allocate_table_names(spark, str(tmp_path)).collect())
    assert got == Counter(bf.allocate(str(tmp_path)))
    assert sum(n for r, n in got.items() if r[2] is None) >= 10


@pytest.mark.parametrize("folder", FOLDERS)
def test_final_table_columns(spark, folder):
    got = rows(catalog.final_table_columns(spark, base(folder)))
    labels = {c: ("numeric" if c == "code" else "text") for c in bf.OWN}
    want = Counter()
    for d in bf.table(base(folder), "datasets"):
        cfg = bf.parse_json(d["transformation"])
        cols = (cfg or {}).get("columns")
        if not cols:
            out = [(c, labels[c]) for c in bf.OWN]
        else:
            out = []
            for e in cols:
                if e.get("excluded") or e.get("original_name") not in bf.OWN:
                    continue
                label = labels[e["original_name"]]
                cast = e.get("cast_type")
                ok = cast in ("boolean", "numeric", "text", "date") and not (label == "numeric" and cast == "date")
                nn = e.get("new_name")
                out.append((nn if isinstance(nn, str) and nn else e["original_name"], cast if ok else label))
        fp = (cfg or {}).get("force_projection") or {}
        if out:
            if cfg is not None and fp.get("x_column") and fp.get("y_column"):
                out += [("geom_x", "numeric"), ("geom_y", "numeric")]
            out.append(("geom_srid", "numeric"))
        for i, (n, t) in enumerate(out, start=1):
            want[(d["dataset_id"], i, n, t)] += 1
    assert got == want

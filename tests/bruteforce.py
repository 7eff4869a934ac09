"""Independent plain-Python versions of jobs, used as test oracles.

They read the stored tables with pyarrow and follow the documented rules
row by row, sharing no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import struct
import unicodedata
import urllib.parse

import pyarrow.parquet as pq

OWN = ["name", "city", "category", "x_text", "y_text", "geom_text", "amount_text", "flag_text", "date_text",
       "code", "note"]
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    return float(t) if NUM.fullmatch(t) else None


def parse_json(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def srid_of(text):
    cfg = parse_json(text)
    t = ((cfg or {}).get("force_projection") or {}).get("type")
    if isinstance(t, str) and re.fullmatch(r"EPSG:[0-9]+", t):
        return int(t[5:])
    return 4326


# --- names ---------------------------------------------------------------------
def sanitize(title):
    s = "".join(ch for ch in unicodedata.normalize("NFKD", title) if not unicodedata.combining(ch))
    s = s.replace(" ", "_").replace("-", "_")
    s = "".join(ch for ch in s if (ch.isascii() and (ch.isalnum() or ch == "_")))
    s = s.lower().strip("_")
    if s[:1].isdigit():
        s = "layer_" + s
    return s[:63]


def allocate(base):
    ds = table(base, "datasets")
    inv = {(r["schema_name"], r["table_name"]) for r in table(base, "table_inventory")}
    taken = set()
    out = {}
    for d in sorted(ds, key=lambda r: (r["created_at"], r["dataset_id"])):
        b = sanitize(d["title"]) if d["title"] is not None else ""
        b = b or "layer"
        schema = d["organization"].lower()
        cands = [b[:54]] + [f"{b[:51]}_{k}" for k in range(1, 20)]
        chosen = next((c for c in cands if (schema, c) not in inv and (schema, c) not in taken), None)
        if chosen:
            taken.add((schema, chosen))
        out[d["dataset_id"]] = (d["dataset_id"], schema, chosen)
    return list(out.values())


# --- encodings and landed CSV --------------------------------------------------------
def encoding_of(body):
    s = body[:262144]
    if s.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    if s.startswith(b"\xff\xfe") or s.startswith(b"\xfe\xff"):
        return "utf-16"
    for cut in range(0, 4):
        try:
            (s[:len(s) - cut] if cut else s).decode("utf-8")
        except UnicodeDecodeError:
            continue
        tail = s[len(s) - cut:] if cut else b""
        if cut == 0 or (tail and tail[0] >= 0xC2):
            return "utf-8"
    return "windows-1252"


def landed_csv(base):
    out = []
    for f in table(base, "landed_files"):
        if f["http_status"] != 200 or not f["body"]:
            continue
        enc = encoding_of(f["body"])
        codec = {"utf-8-sig": "utf-8-sig", "utf-16": "utf-16", "utf-8": "utf-8"}.get(enc, "cp1252")
        text = f["body"].decode(codec, errors="replace")
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
        lines = [ln for ln in lines if ln != ""]
        if not lines:
            continue
        sep = ";" if ";" in lines[0] else ","
        header = lines[0].split(sep)
        label = "utf-8" if enc == "utf-8-sig" else enc
        for i, ln in enumerate(lines[1:], start=1):
            fields = ln.split(sep)
            vals = []
            for c in ["nom", "ville", "x", "y", "montant", "actif", "date"]:
                j = header.index(c) if c in header else -1
                vals.append(fields[j] if 0 <= j < len(fields) else None)
            out.append((f["file_id"], f["dataset_id"], i, label, *vals))
    return out


# --- geometry ----------------------------------------------------------------------
def _wkt_tokens(text):
    return re.findall(r"[A-Za-z]+|\(|\)|,|[^\s(),]+", text)


def parse_wkt(text):
    """(type, points) of WKT text, or None."""
    toks = _wkt_tokens(text)
    pos = 0

    def peek():
        return toks[pos] if pos < len(toks) else None

    def take(v=None):
        nonlocal pos
        t = peek()
        if t is None or (v is not None and t.upper() != v):
            raise ValueError
        pos += 1
        return t

    def coord():
        vals = []
        while peek() is not None and NUM.fullmatch(peek()):
            vals.append(float(take()))
        if not 2 <= len(vals) <= 4:
            raise ValueError
        return (vals[0], vals[1])

    def seq(item):
        take("(")
        items = [item()]
        while peek() == ",":
            take(",")
            items.append(item())
        take(")")
        return items

    def line():
        pts = seq(coord)
        if len(pts) < 2:
            raise ValueError
        return pts

    def ring():
        pts = seq(coord)
        if len(pts) < 4 or pts[0] != pts[-1]:
            raise ValueError
        return pts

    kind = take().upper()
    if peek() and peek().upper() in ("Z", "M", "ZM"):
        take()
    if peek() and peek().upper() == "EMPTY":
        take()
        pts = []
    elif kind == "POINT":
        pts = seq(coord)
        if len(pts) != 1:
            raise ValueError
    elif kind == "LINESTRING":
        pts = line()
    elif kind == "POLYGON":
        pts = [p for r in seq(ring) for p in r]
    elif kind == "MULTIPOINT":
        def mp():
            if peek() == "(":
                inner = seq(coord)
                if len(inner) != 1:
                    raise ValueError
                return inner
            return [coord()]
        pts = [p for g in seq(mp) for p in g]
    elif kind == "MULTILINESTRING":
        pts = [p for g in seq(line) for p in g]
    elif kind == "MULTIPOLYGON":
        pts = [p for poly in seq(lambda: seq(ring)) for r in poly for p in r]
    else:
        raise ValueError
    if pos != len(toks):
        raise ValueError
    return kind, pts


def parse_wkb(buf):
    pts = []

    def read(p):
        order = buf[p]
        e = "<" if order == 1 else ">" if order == 0 else None
        if e is None:
            raise ValueError
        code = struct.unpack_from(e + "I", buf, p + 1)[0]
        p += 5
        kinds = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING",
                 6: "MULTIPOLYGON", 7: "GEOMETRYCOLLECTION"}
        if code not in kinds:
            raise ValueError
        if code == 1:
            x, y = struct.unpack_from(e + "dd", buf, p)
            if not (math.isnan(x) and math.isnan(y)):
                pts.append((x, y))
            return kinds[code], p + 16
        if code == 2:
            n = struct.unpack_from(e + "I", buf, p)[0]
            p += 4
            if n == 1:
                raise ValueError
            for _ in range(n):
                pts.append(struct.unpack_from(e + "dd", buf, p))
                p += 16
            return kinds[code], p
        if code == 3:
            rings = struct.unpack_from(e + "I", buf, p)[0]
            p += 4
            for _ in range(rings):
                n = struct.unpack_from(e + "I", buf, p)[0]
                p += 4
                ring = []
                for _ in range(n):
                    ring.append(struct.unpack_from(e + "dd", buf, p))
                    p += 16
                if n and (n < 4 or ring[0] != ring[-1]):
                    raise ValueError
                pts.extend(ring)
            return kinds[code], p
        n = struct.unpack_from(e + "I", buf, p)[0]
        p += 4
        for _ in range(n):
            _, p = read(p)
        return kinds[code], p

    kind, _ = read(0)
    return kind, pts


def parse_geometry(text):
    if text is None or text.strip() == "":
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"[0-9A-Fa-f]+", t):
            return parse_wkb(bytes.fromhex(t))
        return parse_wkt(t)
    except (ValueError, IndexError, struct.error):
        return None


def shortest_plain(v):
    """Shortest round-trip decimal text of a double without exponent."""
    mant, _, exp = repr(float(v)).lower().partition("e")
    neg = mant.startswith("-")
    ip, _, fp = mant.lstrip("-").partition(".")
    digits = ip + fp
    point = len(ip) + int(exp or 0)
    if point >= len(digits):
        r = digits + "0" * (point - len(digits))
    elif point <= 0:
        r = "0." + "0" * (-point) + digits
    else:
        r = digits[:point] + "." + digits[point:]
    if "." in r:
        r = r.rstrip("0").rstrip(".")
    r = r.lstrip("0") or "0"
    if r.startswith("."):
        r = "0" + r
    return "-" + r if neg and r != "0" else r


# --- access rules -------------------------------------------------------------------
def upsert_rules(base):
    live = {d["dataset_id"] for d in table(base, "datasets")}
    rules = {(r["dataset_id"], r["rule_type"], r["group_or_role"]): r["rule_value"] for r in table(base, "access_rules")}
    reqs = {tuple(sorted(r.items())): r for r in table(base, "rule_requests")}.values()
    for q in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        if q["dataset_id"] not in live:
            continue
        a = q["action"]
        if a == "publish":
            rules[(q["dataset_id"], "DATA", "*")] = "READ"
        elif a == "unpublish":
            rules.pop((q["dataset_id"], "DATA", "*"), None)
        elif q["rule_type"] in ("DATA", "METADATA"):
            key = (q["dataset_id"], q["rule_type"], q["group_or_role"])
            if a == "upsert":
                rules[key] = q["rule_value"] if q["rule_value"] is not None else "READ"
            elif a == "delete":
                rules.pop(key, None)
    return {k + (v,) for k, v in rules.items()}


def form_encode(v):
    return urllib.parse.quote_plus(str(v), safe="")


def wfs_pages(base):
    out = []
    for r in table(base, "ogc_layers"):
        if r["protocol"] != "WFS" or not r["feature_count"] or r["feature_count"] <= 0:
            continue
        root = r["service_url"].split("?", 1)[0]
        for start in range(0, r["feature_count"], r["page_size"]):
            q = urllib.parse.urlencode([("SERVICE", "WFS"), ("VERSION", "2.0.0"), ("REQUEST", "GetFeature"),
                                        ("TYPENAMES", r["layer"]), ("OUTPUTFORMAT", "application/json"),
                                        ("startIndex", start), ("count", r["page_size"])])
            out.append((r["service_url"], r["layer"], start, f"{root}?{q}"))
    return out


def last_fire(cron, at):
    if cron == "* * * * *":
        return at.replace(second=0, microsecond=0)
    if cron == "0 * * * *":
        return at.replace(minute=0, second=0, microsecond=0)
    s = at - dt.timedelta(hours=4)
    day = s.replace(hour=0, minute=0, second=0, microsecond=0)
    if cron == "0 4 * * 1":
        day = day - dt.timedelta(days=day.weekday())
    elif cron == "0 4 1 * *":
        day = day.replace(day=1)
    elif cron == "0 4 1 1 *":
        day = day.replace(month=1, day=1)
    return day + dt.timedelta(hours=4)

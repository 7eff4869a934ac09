"""Download metadata and fetch errors of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecraft.functions.text import file_type_of_extension

# MIME type (lower case, parameters removed) to file type.
MIME_FILE_TYPES = {
    "application/json": "geojson",
    "application/geo+json": "geojson",
    "application/vnd.geo+json": "geojson",
    "text/csv": "csv",
    "application/csv": "csv",
    "application/geopackage+sqlite3": "gpkg",
    "application/x-sqlite3": "gpkg",
    "application/vnd.apache.parquet": "parquet",
    "application/x-parquet": "parquet",
    "application/parquet": "parquet",
}
ZIP_MIME = "application/zip"

# Fetch error kinds, first match wins: (kind, case-sensitive substrings).
FETCH_ERROR_KINDS = [
    ("auth", ["530", "Login incorrect"]),
    ("not_found", ["550", "No such file"]),
]
TIMEOUT_WORDS = ["timed out", "timeout"]
REFUSED_TEXT = "Connection refused"


def _drop_last_extension(c: Column) -> Column:
    return F.regexp_replace(c, r"(?s)\.[^.]*\z", "")


def url_path(url: Column) -> Column:
    """Path of a URL without scheme, host, query or fragment."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def url_file_name(url: Column) -> Column:
    """Last path segment of a URL without its last extension; null if empty."""
    name = _drop_last_extension(F.substring_index(url_path(url), "/", -1))
    return F.when(name != "", name)


def url_extension(url: Column) -> Column:
    seg = F.substring_index(url_path(url), "/", -1)
    return F.when(seg.contains("."), F.lower(F.substring_index(seg, ".", -1)))


def disposition_file_name(cd: Column) -> Column:
    """File name from a Content-Disposition header: after 'filename=', else
    after "filename*=UTF-8''"; quotes stripped, last extension removed (the
    result may be empty); null when the header names no file."""
    plain = F.when(F.instr(cd, "filename=") > 0, F.substr(cd, F.instr(cd, "filename=") + 9))
    marker = "filename*=UTF-8''"
    starred = F.when(F.instr(cd, marker) > 0, F.substr(cd, F.instr(cd, marker) + len(marker)))
    raw = F.coalesce(plain, starred)
    unquoted = F.regexp_replace(raw, '^"+|"+\\z', "")
    return _drop_last_extension(unquoted)


def download_file_name(cd: Column, url: Column) -> Column:
    return F.coalesce(disposition_file_name(cd), url_file_name(url))


def download_file_type(content_type: Column, url: Column) -> Column:
    """File type from the MIME type, else from the URL extension."""
    mime = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    mapping = F.create_map(*[F.lit(x) for kv in MIME_FILE_TYPES.items() for x in kv])
    by_ext = file_type_of_extension(url_extension(url))
    return F.coalesce(F.try_element_at(mapping, mime),
                      F.when(content_type.contains(ZIP_MIME), F.lit("shapefile")),
                      by_ext)


def fetch_error_kind(text: Column) -> Column:
    """User-facing kind of a fetch error text."""
    expr = None
    for kind, needles in FETCH_ERROR_KINDS:
        cond = None
        for n in needles:
            cond = text.contains(n) if cond is None else cond | text.contains(n)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    low = F.lower(text)
    timeout = low.contains(TIMEOUT_WORDS[0]) | low.contains(TIMEOUT_WORDS[1])
    return (expr.when(timeout, F.lit("timeout"))
            .when(text.contains(REFUSED_TEXT), F.lit("refused"))
            .otherwise(F.lit("other")))

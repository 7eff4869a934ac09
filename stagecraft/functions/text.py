"""Name and text helpers used by the catalog: table names, file names, roles,
titles and text search patterns."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from stagecraft.functions.values import strip_ws
from stagecraft.session import ship_library_to_active_session

# Longest identifier the store accepts, and the cut used for final table names
# before a numeric suffix is added.
MAX_IDENTIFIER_LENGTH = 63
NAME_BASE_LENGTH = 54
NAME_SUFFIXED_BASE_LENGTH = 51
NAME_SUFFIX_COUNT = 19

# Identifier rule for schema and table names: a lower-case ASCII letter, then
# lower-case ASCII letters, digits or '_' (a single trailing line feed is
# tolerated, as Python's re '$' does).
IDENTIFIER_PATTERN = r"^[a-z][a-z0-9_]*\n?\z"

# File extension (lower case) to supported file type.
EXTENSION_FILE_TYPES = {
    "csv": "csv",
    "geojson": "geojson",
    "json": "json",
    "shp": "shapefile",
    "gpkg": "gpkg",
    "parquet": "parquet",
    "geoparquet": "parquet",
    "zip": "zip",
}

# Prefix of map-server role names and the everyone wildcard.
ROLE_PREFIX = "ROLE_"
EVERYONE = "*"

# Fallback title of datasets published without one.
NO_TITLE = "No title"


@pandas_udf(StringType())
def _nfkd_without_marks(s: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with combining marks removed."""
    def fold(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))
    return s.map(fold)


def ascii_fold(c: Column) -> Column:
    """NFKD-decompose and drop combining marks; ASCII text never leaves the JVM."""
    ship_library_to_active_session()
    non_ascii = c.rlike(r"[^\x00-\x7F]")
    return F.coalesce(_nfkd_without_marks(F.when(non_ascii, c)), c)


def sanitize_name(title: Column) -> Column:
    """Safe lower-case table name derived from a title.

    Accents are folded, spaces and '-' become '_', every other character that
    is not an ASCII letter, digit or '_' is dropped, the text is lower-cased and
    stripped of outer '_', prefixed with 'layer_' when it starts with a digit
    and cut to 63 characters.  The result may be empty.
    """
    s = ascii_fold(title)
    s = F.regexp_replace(s, r"[ \-]", "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_]", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"^_+|_+$", "")
    s = F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("layer_"), s)).otherwise(s)
    return F.substring(s, 1, MAX_IDENTIFIER_LENGTH)


def identifier_problem(name: Column) -> Column:
    """First failing identifier rule: 'empty', 'pattern', 'too_long' or null."""
    return (F.when(strip_ws(name) == "", F.lit("empty"))
            .when(~name.rlike(IDENTIFIER_PATTERN), F.lit("pattern"))
            .when(F.length(name) > MAX_IDENTIFIER_LENGTH, F.lit("too_long")))


def strip_extension(file_name: Column) -> Column:
    """File name without its last '.' part, when a character precedes that '.'."""
    return F.regexp_replace(file_name, r"(?s)^(.+)\.[^.]*$", "$1")


def file_extension(file_name: Column) -> Column:
    """Lower-cased text after the last '.'; null when there is no '.'."""
    return F.when(file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1)))


def file_type_of_extension(ext: Column) -> Column:
    """Supported file type of a lower-case extension, else null."""
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_FILE_TYPES.items() for x in kv])
    return F.try_element_at(mapping, ext)


def role_name(group: Column) -> Column:
    """Map-server role of a group name: '*' kept, else upper-cased with a single
    'ROLE_' prefix."""
    u = F.upper(strip_ws(group))
    return (F.when(group == EVERYONE, F.lit(EVERYONE))
            .when(u.startswith(ROLE_PREFIX), u)
            .otherwise(F.concat(F.lit(ROLE_PREFIX), u)))


def clean_title(title: Column) -> Column:
    """Trimmed title, or the fixed fallback when blank or null."""
    t = strip_ws(title)
    return F.when(t.isNull() | (t == ""), F.lit(NO_TITLE)).otherwise(t)


def display_title(title: Column, file_name: Column, import_type: Column,
                  source_url: Column, layer: Column) -> Column:
    """Display title: the title, else the file stem, else the last segment of a
    database source, else the layer of an API source, else ''."""
    def present(c):
        return F.when(c.isNotNull() & (c != ""), c)
    return F.coalesce(
        present(title),
        present(strip_extension(file_name)),
        present(F.when((import_type == "database") & source_url.isNotNull(),
                       F.substring_index(source_url, "/", -1))),
        present(F.when(import_type == "api", layer)),
        F.lit(""),
    )


def like_pattern_regex(pattern: str, escape: str = "\\") -> str:
    """Java regex equivalent of a SQL LIKE pattern ('%', '_', escape char).

    The escape character makes the next character literal, whatever it is.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == escape and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + r"\z"


def ilike_unescaped(c: Column, pattern: str) -> Column:
    """Case-insensitive LIKE, by Unicode lower-casing of both sides."""
    return F.lower(c).rlike(like_pattern_regex(pattern.lower()))

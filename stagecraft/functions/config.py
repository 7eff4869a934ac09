"""The saved column configuration of a dataset, as stored JSON text.

A configuration is ``{"columns": [{original_name, original_type, new_name,
excluded, cast_type, filter: {operator, value}}], "force_projection": {type,
x_column, y_column}}``.  It is parsed with ``from_json`` into a struct so it
travels with the rows and every decision stays a Column expression.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.functions.values import strip_ws

CONFIG_SCHEMA = (
    "columns array<struct<original_name: string, original_type: string, new_name: string, "
    "excluded: boolean, cast_type: string, filter: struct<operator: string, value: string>>>, "
    "force_projection struct<type: string, x_column: string, y_column: string>"
)

# Filter operators of a column configuration.
FILTER_OPERATORS = ["exactly", "contains", "starts_with"]
# User-facing cast targets.
CAST_TYPES = ["boolean", "numeric", "text", "date"]
# Coordinate reference system used when none is configured.
DEFAULT_SRID = 4326


def config_parses(text: Column) -> Column:
    """True when the text is a JSON object (null and malformed text are false)."""
    return F.json_object_keys(text).isNotNull()


def parse_config(text: Column) -> Column:
    """Configuration struct, null when the text is not a JSON object."""
    return F.when(config_parses(text), F.from_json(text, CONFIG_SCHEMA))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def configured_srid(cfg: Column) -> Column:
    """SRID n of a force_projection type 'EPSG:n', else null."""
    t = cfg["force_projection"]["type"]
    return F.when(t.rlike(r"^EPSG:[0-9]+$"), F.substring_index(t, ":", -1).try_cast("int"))


def effective_srid(cfg: Column) -> Column:
    """Configured SRID, else the default."""
    return F.coalesce(configured_srid(cfg), F.lit(DEFAULT_SRID))


def has_xy(cfg: Column) -> Column:
    """Both X and Y columns configured (non-empty)."""
    fp = cfg["force_projection"]
    return F.coalesce(non_empty(fp["x_column"]) & non_empty(fp["y_column"]), F.lit(False))


def output_name(entry: Column) -> Column:
    """Name a column entry gets in the output: new_name when non-empty."""
    return F.when(non_empty(entry["new_name"]), entry["new_name"]).otherwise(entry["original_name"])


def first_name_problem(columns: Column) -> Column:
    """Struct (kind, name) of the first entry whose output name is empty or repeats an earlier one, else null."""
    names = F.transform(columns, output_name)

    def problem(i):
        n = F.try_element_at(names, i)
        kind = (F.when(n.isNull() | (strip_ws(n) == ""), F.lit("empty_name"))
                .when(F.array_position(names, n) < i, F.lit("duplicate_name")))
        name = F.when(kind == "empty_name", F.try_element_at(columns, i)["original_name"]).otherwise(n)
        return F.struct(kind.alias("kind"), name.alias("name"))

    found = F.filter(F.transform(F.sequence(F.lit(1), F.size(names)), problem), lambda p: p["kind"].isNotNull())
    return F.when(F.size(columns) > 0, F.try_element_at(found, F.lit(1)))


# --- one dataset: the same structure on the driver ------------------------------

def read_config(text: str | None) -> Row | None:
    """One saved configuration as a row of ``CONFIG_SCHEMA``; None for null or malformed text."""
    try:
        raw = json.loads(text or "")
    except ValueError:
        return None
    return _shaped(raw, T.StructType.fromDDL(CONFIG_SCHEMA)) if isinstance(raw, dict) else None


def _shaped(value, kind: T.DataType):
    """A JSON value cut to a type: unknown fields are dropped, missing ones are None."""
    if isinstance(kind, T.StructType):
        return Row(**{f.name: _shaped(value.get(f.name), f.dataType) for f in kind}) if isinstance(value, dict) else None
    if isinstance(kind, T.ArrayType):
        return [_shaped(v, kind.elementType) for v in value] if isinstance(value, list) else None
    return value


def shown_name(entry: Row) -> str:
    """As ``output_name``, for an entry on the driver."""
    return entry.new_name or entry.original_name


def saved_srid(cfg: Row | None) -> int:
    """As ``effective_srid``, for a configuration on the driver."""
    found = re.fullmatch("EPSG:([0-9]+)", (cfg and cfg.force_projection and cfg.force_projection.type) or "")
    return int(found[1]) if found else DEFAULT_SRID

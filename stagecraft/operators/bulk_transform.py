"""The column pipeline applied to every dataset at once.

Each dataset's saved configuration is first compiled, on the (small) catalog
side, into a per-dataset *plan row*: which own columns it keeps and under what
names, the cast of each, its counted filters, the source columns of its X/Y
points and its SRID.  Staged rows then meet their plan row by an equi-join on
``dataset_id`` and every decision is a Column expression.

Because datasets choose different columns and types, the bulk output keeps one
typed *slot* per own column and user-facing type (``<column>__text``,
``__numeric``, ``__boolean``, ``__date``); a dataset's own final table is the
projection of its slots under its output names (``final_view``).  Unused slots
are all-null columns, which Parquet stores almost for free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stagecraft.functions import geometry as geo
from stagecraft.functions.config import (CAST_TYPES, FILTER_OPERATORS, config_parses, configured_srid, effective_srid,
                                         first_name_problem, non_empty, output_name, parse_config)
from stagecraft.functions.config import shown_name
from stagecraft.functions.values import cast_column
from stagecraft.operators.transform import configured_filter, counted_filters
from stagecraft.tables import GEOMETRY_COLUMN, OWN_COLUMN_LABELS, OWN_COLUMNS

SLOT_TYPES = ["text", "numeric", "boolean", "date"]


def slot(column: str, kind: str) -> str:
    return f"{column}__{kind}"


def own_column_text(name: Column) -> Column:
    """Text of the own column named by ``name`` (code as decimal digits)."""
    expr = None
    for c in OWN_COLUMNS:
        v = F.col(c).cast("string")
        expr = F.when(name == c, v) if expr is None else expr.when(name == c, v)
    return expr


def _entry_kind(entry: Column) -> Column:
    """Type a kept entry gives its source column; a cast that cannot be done
    keeps the column's own type."""
    expr = None
    for column, label in OWN_COLUMN_LABELS.items():
        possible = [t for t in SLOT_TYPES if cast_column(F.col(column), t, label) is not None]
        kind = F.when(entry["cast_type"].isin(possible), entry["cast_type"]).otherwise(F.lit(label))
        hit = entry["original_name"] == column
        expr = F.when(hit, kind) if expr is None else expr.when(hit, kind)
    return expr


def _unusable_filter(entry: Column) -> Column:
    """A filter without a known operator or a value."""
    usable = entry["filter"]["operator"].isin(FILTER_OPERATORS) & (entry["filter"]["value"] != "")
    return entry["filter"].isNotNull() & ~F.coalesce(usable, F.lit(False))


def dataset_plans(datasets: DataFrame) -> DataFrame:
    """One plan row per dataset, compiled from its saved configuration.

    ``need_<column>_<type>`` tells whether some kept entry shows the column in
    that type (a column listed twice may be shown in two types); X/Y sources
    are the own columns whose output names the projection gives.
    """
    # Parse each configuration once, then derive the arrays every plan column
    # reads (kept entries, their type tags) once, each in its own projection.
    datasets = datasets.select("dataset_id", config_parses(F.col("transformation")).alias("_parses"),
                               parse_config(F.col("transformation")).alias("_cfg"))
    cols = F.col("_cfg")["columns"]
    datasets = datasets.select(
        "dataset_id", "_parses", "_cfg", (cols.isNull() | (F.size(cols) == 0)).alias("_default"),
        F.filter(cols, lambda e: ~F.coalesce(e["excluded"], F.lit(False))
                 & e["original_name"].isin(OWN_COLUMNS)).alias("_kept"))
    datasets = datasets.select(
        "*", F.transform("_kept", lambda e: F.concat(e["original_name"], F.lit(":"), _entry_kind(e))).alias("_tags"),
        F.transform("_kept", lambda e: F.struct(output_name(e).alias("name"),
                                                e["original_name"].alias("src"))).alias("_names"))
    parses = F.col("_parses")
    cfg = F.col("_cfg")
    use_default = F.col("_default")
    kept = F.col("_kept")
    out = [F.col("dataset_id"),
           F.when(use_default, F.lit(None)).otherwise(counted_filters(cfg)).alias("filters"),
           (~use_default & (F.size(kept) == 0)).alias("no_columns"),
           F.coalesce(first_name_problem(F.col("_cfg.columns")).isNotNull(), F.lit(False)).alias("bad_names"),
           F.coalesce(F.exists(kept, _unusable_filter), F.lit(False)).alias("bad_filters"),
           (F.coalesce(non_empty(cfg["force_projection"]["type"]), F.lit(False)) & configured_srid(cfg).isNull()).alias("bad_crs"),
           effective_srid(cfg).alias("srid")]
    # Each slot test is a plain lookup in the entries' "column:type" tags.
    tags = F.col("_tags")
    for c in OWN_COLUMNS:
        label = OWN_COLUMN_LABELS[c]
        for t in SLOT_TYPES:
            asked = F.array_contains(tags, F.lit(f"{c}:{t}"))
            out.append((F.when(use_default, F.lit(t == label)).otherwise(F.coalesce(asked, F.lit(False))))
                       .alias(f"need_{c}_{t}"))
    fp = cfg["force_projection"]
    x_set = parses & F.coalesce(non_empty(fp["x_column"]), F.lit(False))
    y_set = parses & F.coalesce(non_empty(fp["y_column"]), F.lit(False))

    # X/Y columns are named after renaming: the own column of the first kept
    # entry now called so (every own column keeps its name without a configuration).
    def source_of(target):
        named = F.try_element_at(F.filter("_names", lambda e: e["name"] == target), F.lit(1))["src"]
        return F.when(use_default, F.when(target.isin(OWN_COLUMNS), target)).otherwise(named)

    plan = datasets.select(*out, x_set.alias("x_set"), y_set.alias("y_set"),
                           source_of(fp["x_column"]).alias("x_source"), source_of(fp["y_column"]).alias("y_source"))
    xy_invalid = (F.col("x_set") != F.col("y_set")) | (
        F.col("x_set") & (F.col("x_source").isNull() | F.col("y_source").isNull()))
    return plan.withColumn("has_xy", F.col("x_set") & F.col("y_set")).withColumn("xy_invalid", xy_invalid)


def dataset_filters(datasets: DataFrame) -> DataFrame:
    """Narrow plan rows: each dataset's counted filters and whether its
    configuration keeps no column (for jobs that only filter)."""
    cfg = parse_config(F.col("transformation"))
    cols = cfg["columns"]
    use_default = cols.isNull() | (F.size(cols) == 0)
    kept = F.filter(cols, lambda e: ~F.coalesce(e["excluded"], F.lit(False)) & e["original_name"].isin(OWN_COLUMNS))
    return datasets.select(
        "dataset_id",
        F.when(use_default, F.lit(None)).otherwise(counted_filters(cfg)).alias("filters"),
        (~use_default & (F.size(kept) == 0)).alias("no_columns"))


def kept_rows(staged: DataFrame, plans: DataFrame) -> DataFrame:
    """Staged rows of known datasets that pass their dataset's filters, with
    the dataset's plan columns attached."""
    return staged.join(plans, "dataset_id").where(configured_filter(F.struct(F.col("filters").alias("columns"))))


def transform_rows(rows: DataFrame) -> DataFrame:
    """Typed slots, points and SRID of rows joined with their plan."""
    out = [F.col("dataset_id"), F.col("line_no")]
    for c in OWN_COLUMNS:
        label = OWN_COLUMN_LABELS[c]
        for t in SLOT_TYPES:
            value = cast_column(F.col(c), t, label)
            if value is None:
                out.append(F.lit(None).cast(_spark_type(t)).alias(slot(c, t)))
            else:
                out.append(F.when(F.col(f"need_{c}_{t}"), value).cast(_spark_type(t)).alias(slot(c, t)))
    return rows.select(*out, *_final_geometry("geom_x", "geom_y"), F.col("srid").alias("geom_srid"))


def _final_geometry(x_name: str, y_name: str) -> list[Column]:
    """The point of the configured X/Y columns, and ``geom``: that point, else the geometry text if it is shown, as WKB."""
    shows_text = F.greatest(*[F.col(f"need_{GEOMETRY_COLUMN}_{t}") for t in SLOT_TYPES])
    x, y = (F.when(F.col("has_xy"), v) for v in geo.points_xy(own_column_text(F.col("x_source")), own_column_text(F.col("y_source"))))
    text = F.when(~F.col("has_xy") & shows_text, F.col(GEOMETRY_COLUMN))
    return [x.alias(x_name), y.alias(y_name), geo.geometry_wkb(text, x, y).alias("geom")]


def row_geometries(rows: DataFrame) -> DataFrame:
    """Geometry of rows joined with their plan: the point of the configured X/Y columns, else the staged
    geometry text if the dataset shows it; ``srid`` labels it, coordinates never move."""
    shown = F.when(F.col("geom").isNotNull() & F.col("_x").isNull(), F.col(GEOMETRY_COLUMN))
    parsed = geo.with_geometry(
        rows.select("dataset_id", "line_no", "srid", GEOMETRY_COLUMN, *_final_geometry("_x", "_y")).withColumn("_text", shown),
        text="_text", keep=["dataset_id", "line_no", "srid", "_x", "_y", "geom"])
    point = F.col("_x").isNotNull()
    return parsed.select(
        "dataset_id", "line_no", "srid",
        F.when(point, F.lit("POINT")).otherwise(F.col("g.geometry_type")).alias("geometry_type"),
        F.when(point, F.lit(1)).otherwise(F.col("g.vertex_count")).cast("int").alias("vertex_count"),
        *[F.coalesce(f"_{c[-1]}", f"g.{c}").alias(c) for c in ("minx", "miny", "maxx", "maxy")], "geom")


def _spark_type(kind: str) -> str:
    return {"text": "string", "numeric": "double", "boolean": "boolean", "date": "timestamp"}[kind]


def final_view(final_rows: DataFrame, cfg: Row | None) -> DataFrame:
    """One dataset's final table: its slots under its output names, in order
    (an entry listed twice is shown twice), and its geometry as WKB in ``geom``
    unless no row has one."""
    if cfg is None or not cfg.columns:
        entries = [(c, c, None) for c in OWN_COLUMNS]
    else:
        entries = [(e.original_name, shown_name(e), e.cast_type) for e in cfg.columns
                   if not e.excluded and e.original_name in OWN_COLUMNS]
    cols = [F.col("row_id")]
    for src, name, cast in entries:
        label = OWN_COLUMN_LABELS[src]
        kind = cast if cast in CAST_TYPES else label
        if cast_column(F.col(src), kind, label) is None:
            kind = label
        cols.append(F.col(slot(src, kind)).alias(name))
    has_xy = bool(cfg and cfg.force_projection and cfg.force_projection.x_column and cfg.force_projection.y_column)
    if has_xy:
        cols += [F.col("geom_x"), F.col("geom_y")]
    if not final_rows.where("geom IS NOT NULL").isEmpty():
        cols.append(F.col("geom"))
    cols.append(F.col("geom_srid"))
    return final_rows.select(*cols)

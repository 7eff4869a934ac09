"""The column pipeline of a dataset: choose, filter, rename, cast, points, CRS.

Two forms of the same semantics:

* ``apply_transformation`` -- one dataset whose configuration is known on the
  driver (previews, single-table processing).  It compiles the configuration
  into one ``where`` and one ``select`` so Catalyst prunes unread columns at the
  scan and the whole pipeline is a single narrow stage.
* ``configured_filter`` -- many datasets at once, each row carrying its own
  dataset's parsed configuration; the filters are evaluated with higher-order
  array functions inside the JVM.

Order of steps: exclusion and filters on the original columns, then the
simultaneous rename, then casts under the new names, then points and CRS.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.functions import geometry as geo
from stagecraft.functions.config import FILTER_OPERATORS, saved_srid, shown_name
from stagecraft.functions.values import cast_column, to_number
from stagecraft.tables import OWN_COLUMNS


class TransformationError(ValueError):
    """A configuration that cannot be applied to its table."""


def match_filter(text: Column, operator: str | Column, value: str | Column) -> Column:
    """Case-insensitive text comparison of one configured filter.

    The column is read as text; '%', '_' and '\\' in the value are ordinary
    characters.  A null column never matches (the result is false, not null).
    """
    t = F.lower(text.cast("string"))
    v = F.lower(value if isinstance(value, Column) else F.lit(value))
    op = operator if isinstance(operator, Column) else F.lit(operator)
    m = (F.when(op == "exactly", t == v)
         .when(op == "contains", t.contains(v))
         .when(op == "starts_with", t.startswith(v)))
    return F.coalesce(m, F.lit(False))


def rename_simultaneously(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns all at once in one projection (swapping two names works)."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def type_label(dt: T.DataType) -> str:
    """User-facing type of a Spark type: boolean, numeric, date or text."""
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                       T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)) or type(dt).__name__ == "TimeType":
        return "date"
    return "text"


# --- many datasets: configuration carried by each row ---------------------------

def _own_column_value(name: Column) -> Column:
    """Text of the own column named by ``name`` (code as decimal digits)."""
    expr = None
    for c in OWN_COLUMNS:
        v = F.col(c).cast("string")
        expr = F.when(name == c, v) if expr is None else expr.when(name == c, v)
    return expr


def counted_filters(cfg: Column) -> Column:
    """Filters of a parsed configuration that take part: on a non-excluded entry
    whose original column exists."""
    return F.filter(
        cfg["columns"],
        lambda e: e["filter"].isNotNull()
        & ~F.coalesce(e["excluded"], F.lit(False))
        & e["original_name"].isin(OWN_COLUMNS),
    )


def configured_filter(cfg: Column) -> Column:
    """True when a staged row passes every counted filter of its configuration.

    A null or filter-free configuration keeps every row.
    """
    flt = counted_filters(cfg)
    passes = F.forall(flt, lambda e: match_filter(_own_column_value(e["original_name"]),
                                                  e["filter"]["operator"], e["filter"]["value"]))
    return F.coalesce(passes, F.lit(True))


# --- one dataset: configuration known on the driver -----------------------------

def apply_transformation(df: DataFrame, cfg: Row | None,
                         include_excluded: bool = False) -> DataFrame:
    """Apply one dataset's configuration to its staging rows, lazily.

    ``cfg=None`` returns the rows unchanged.  With ``include_excluded`` the
    excluded columns are shown under their new names with their casts and
    filters dropped (the editor preview).
    """
    if cfg is None:
        return df
    if not cfg.columns:
        return apply_points_and_crs(df, cfg)
    schema = {f.name: f.dataType for f in df.schema.fields}
    kept = [c for c in cfg.columns if c.original_name in schema and (include_excluded or not c.excluded)]
    if not kept:
        # Every column excluded: no columns at all, and no rows.
        return df.sparkSession.createDataFrame([], T.StructType([]))

    unusable = [c.original_name for c in kept if c.filter is not None and not c.excluded
                and (c.filter.operator not in FILTER_OPERATORS or not c.filter.value)]
    if unusable:
        raise TransformationError(f"filters without a known operator or a value: {unusable}")
    filters = [match_filter(F.col(c.original_name), c.filter.operator, c.filter.value)
               for c in kept if c.filter is not None and not c.excluded]
    if filters:
        df = df.where(reduce(lambda a, b: a & b, filters))

    out = []
    for c in kept:
        col = F.col(c.original_name)
        if c.cast_type and not c.excluded:
            casted = cast_column(col, c.cast_type, type_label(schema[c.original_name]))
            if casted is not None:
                col = casted
        out.append(col.alias(shown_name(c)))
    result = df.select(*out)
    return apply_points_and_crs(result, cfg)


def apply_points_and_crs(df: DataFrame, cfg: Row) -> DataFrame:
    """Build point coordinates from the configured X/Y columns (looked up under
    their names after renaming) and label the CRS.  Forcing a CRS relabels; it
    never moves coordinates."""
    fp = cfg.force_projection
    if fp is None:
        return df
    x_col, y_col = fp.x_column or None, fp.y_column or None
    if bool(x_col) != bool(y_col):
        raise TransformationError("X and Y columns must be configured together")
    if x_col:
        missing = [c for c in (x_col, y_col) if c not in df.columns]
        if missing:
            raise TransformationError(f"coordinate columns not found after renaming: {missing}")
        x, y = geo.points_xy(F.col(x_col).cast("string"), F.col(y_col).cast("string"))
        df = df.withColumn("geom_x", x).withColumn("geom_y", y)
    return df.withColumn("geom_srid", F.lit(saved_srid(cfg)))


def coordinate_gate(df: DataFrame, x_col: str, y_col: str, max_bad_share: float = 0.8) -> Column:
    """Aggregate expression: true when X and Y are numeric enough to build points."""
    bad_x = F.avg(F.when(to_number(F.col(x_col).cast("string")).isNull(), 1.0).otherwise(0.0))
    bad_y = F.avg(F.when(to_number(F.col(y_col).cast("string")).isNull(), 1.0).otherwise(0.0))
    return ~(F.coalesce(bad_x > max_bad_share, F.lit(False)) | F.coalesce(bad_y > max_bad_share, F.lit(False)))

"""Access to the stored tables and the fixed schema of staged rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagecraft.session import ensure_utc, ship_library

# The columns a staged dataset carries, in table order.  Column configurations
# refer to them by these names.
OWN_COLUMNS = [
    "name", "city", "category", "x_text", "y_text", "geom_text",
    "amount_text", "flag_text", "date_text", "code", "note",
]

# User-facing type label of every own column, as the configuration editor shows it.
OWN_COLUMN_LABELS = {c: ("numeric" if c == "code" else "text") for c in OWN_COLUMNS}

# Name of the staging geometry column.
GEOMETRY_COLUMN = "geom_text"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<base_dir>/<name>.parquet``) in a UTC session."""
    ship_library(spark)
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))

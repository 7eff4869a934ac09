"""Join helpers that keep the size of broadcast sides proven, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on the rows of a side shipped to every executor.  Dimension
# sides used with it are projected to a few narrow columns first.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when counting proves it small.

    The count is a distributed job over the (already projected) side.  Above
    the bound the side is returned unmarked, so the planner falls back to a
    shuffle join where adaptive execution splits skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

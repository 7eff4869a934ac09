"""Global positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row gets its
position inside its partition, and a small table of partition sizes (one row
per partition) supplies each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_global_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based, gap-free position of each row in the total ``order``.

    ``order`` must be total (end with a unique key) so positions are stable.
    The sorted rows are checkpointed to the shared checkpoint folder so the
    positions are computed once and survive the loss of an executor.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = (F.col("_mid") / F.lit(2 ** _LOCAL_BITS)).cast("long")
    local = F.col("_mid") - part * F.lit(2 ** _LOCAL_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny whatever the data size.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    return (ordered.withColumn("_part", part).withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_start"))

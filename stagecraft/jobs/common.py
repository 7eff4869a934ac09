"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stagecraft.tables import read_table


def largest_staged_dataset(spark: SparkSession, base_dir: str) -> str | None:
    """Dataset with the most staged rows (ties to the smallest id).

    Used as the default subject of single-dataset jobs (previews, pages).  The
    aggregation is partial per partition, so a dominant dataset costs nothing
    extra; only one id reaches the driver.
    """
    row = (read_table(spark, base_dir, "staged_rows")
           .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("dataset_id"))
           .select("dataset_id").first())
    return row[0] if row else None


def first_segment(run_id):
    """Text before the first '_' (the whole text when there is none)."""
    return F.substring_index(run_id, "_", 1)


# SQL fragment choosing the same default dataset, for reference queries.
LARGEST_STAGED_DATASET_SQL = (
    "(SELECT dataset_id FROM staged_rows GROUP BY dataset_id "
    "ORDER BY count(*) DESC, dataset_id LIMIT 1)"
)

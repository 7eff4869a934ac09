"""Staging and final tables of many datasets in one store.

A write puts its rows into a folder of its own under ``writes`` and then
commits a new version of the small table ``current``, which names for every
dataset the write that holds its rows.  Replacing a dataset so costs only its
new rows, a dataset replaced by no rows reads as empty, and datasets that a
write does not name keep what they have.  Rows appended to a dataset lie in a
write of their own; the dataset is then held by several writes.  Readers see all of a write or none.

Rows are rebalanced by ``dataset_id`` before the write, which adaptive
execution splits for a dominant dataset, and sorted by it inside files, so a
reader of one dataset skips most row groups.  Rows of replaced writes stay on
disk; writing all of ``read_datasets`` to a new store compacts them.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.sinks.versioned import PREFIX, current_version, newest_complete, read_current, write_version

KEY = "dataset_id"
WRITE = "write_id"


def replace_datasets(df: DataFrame, path: str, replaced: DataFrame | None = None, row_ids: str | None = None) -> DataFrame:
    """Replace, whole, the datasets listed in ``replaced`` (default: those
    present in ``df``) by their rows in ``df``; keep every other dataset.

    ``row_ids`` names a column to add with a random UUID for every row, fixed
    by the write.  Returns the rows of this write, read back.
    """
    written, write_id = _write(df, path, row_ids)
    _commit(df.sparkSession, path, (written if replaced is None else replaced).select(KEY).distinct(), write_id)
    return written


def append_rows(df: DataFrame, path: str, row_ids: str | None = None) -> DataFrame:
    """Add rows to the datasets they name, which keep those they have; return the added rows, read back."""
    written, write_id = _write(df, path, row_ids)
    _commit(df.sparkSession, path, written.select(KEY).distinct(), write_id, keep=True)
    return written


def _write(df: DataFrame, path: str, row_ids: str | None) -> tuple[DataFrame, str]:
    rows = df.hint("rebalance", KEY)
    if row_ids:
        rows = rows.withColumn(row_ids, F.uuid())
    write_id = f"write-{uuid.uuid4().hex}"
    folder = os.path.join(path, "writes", write_id)
    rows.sortWithinPartitions(KEY).write.parquet(folder)
    return df.sparkSession.read.schema(rows.schema).parquet(folder), write_id


def _commit(spark: SparkSession, path: str, changed: DataFrame, write_id: str | None, keep: bool = False) -> None:
    """Name ``write_id`` as the holder of the ``changed`` datasets, or none; with ``keep``, as one more holder.

    Another writer may commit in between; its datasets are then merged in.
    """
    listing = os.path.join(path, "current")
    gone = changed.withColumnRenamed(KEY, "_changed")
    committed = None
    while committed is None:
        number = newest_complete(spark, listing) or 0
        parts = [changed.withColumn(WRITE, F.lit(write_id))] if write_id else []
        if number:
            before = spark.read.parquet(os.path.join(listing, f"{PREFIX}{number}"))
            parts.append(before if keep else before.join(gone, F.col(KEY).eqNullSafe(F.col("_changed")), "left_anti"))
        committed = write_version(reduce(DataFrame.unionByName, parts), listing, after=number)


def drop_datasets(spark: SparkSession, path: str, dropped: DataFrame) -> None:
    """Remove whole datasets (``dataset_id``) from a store, if there is one."""
    if current_version(spark, os.path.join(path, "current")):
        _commit(spark, path, dropped.select(KEY).distinct(), None)


def read_datasets(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current rows of all datasets of a store.

    Only folders that still hold some dataset's rows are read.  With a schema,
    a store without any write reads as empty.
    """
    listing = os.path.join(path, "current")
    if schema is not None and not current_version(spark, listing):
        return spark.createDataFrame([], schema)
    current = read_current(spark, listing)
    live = [r[0] for r in current.select(WRITE).distinct().collect()]  # one name for each write
    if not live:
        return spark.createDataFrame([], schema or f"{KEY} string")
    folders = [os.path.join(path, "writes", w) for w in live]
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(*folders)
    holder = current.select(F.col(KEY).alias("_key"), F.col(WRITE).alias("_write"))
    place = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return (rows.withColumn(WRITE, place)
            .join(holder, F.col(KEY).eqNullSafe(F.col("_key")) & (F.col(WRITE) == F.col("_write")), "left_semi")
            .select(rows.columns))


def read_dataset(spark: SparkSession, path: str, dataset_id: str) -> DataFrame:
    """One dataset's table, from the writes that hold it."""
    held = read_current(spark, os.path.join(path, "current")).where(F.col(KEY) == dataset_id).select(WRITE).collect()
    if not held:
        raise KeyError(dataset_id)
    return spark.read.parquet(*(os.path.join(path, "writes", row[WRITE]) for row in held)).where(F.col(KEY) == dataset_id)

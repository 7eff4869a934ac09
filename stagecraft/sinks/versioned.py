"""Whole-table replacement by numbered versions.

Tables that change as a whole (access rules, catalog rows, the list of current
writes of a dataset store) are written to the folder of the next number.  The
complete version with the largest number is the current one, so nothing that a
reader uses is ever overwritten, and a write that was cut off is never seen.
A version is written apart and then takes its number by a rename that fails if
another writer has it.  Who built on an older version can so merge again.
Earlier versions stay in place for readers still using them.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PREFIX = "version-"


def newest_complete(spark: SparkSession, root: str, prefix: str = PREFIX, below: int | None = None) -> int | None:
    """Largest number (under ``below``) whose folder ``<root>/<prefix><number>`` holds a committed write."""
    fs, path = _folder(spark, root)
    for number in sorted(_numbers(fs, path, prefix), reverse=True):
        if (below is None or number < below) and fs.exists(_child(spark, root, f"{prefix}{number}/_SUCCESS")):
            return number
    return None


def _child(spark: SparkSession, root: str, name: str = ""):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name) if name else root)


def _folder(spark: SparkSession, root: str):
    path = _child(spark, root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _numbers(fs, path, prefix: str) -> list[int]:
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return [int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created, on whatever file system holds it."""
    fs, own = _folder(spark, path)
    fs.delete(own, True)


def write_version(df: DataFrame, root: str, after: int | None = None) -> str | None:
    """Write ``df`` as the next version under ``root``, which makes it current.

    With ``after``, the number of the version that ``df`` was built on (0 for
    none), returns None and changes nothing if another version came since.
    """
    spark = df.sparkSession
    own = os.path.join(root, f"_{uuid.uuid4().hex}")
    df.write.parquet(own)
    while True:
        # Listed before the check, so that a version that comes in between makes the rename fail.
        # The number of a version left incomplete is passed over.
        number = max(_numbers(*_folder(spark, root), PREFIX), default=0)
        if after is not None and (newest_complete(spark, root) or 0) != after:
            remove_own_folder(spark, own)
            return None
        version = f"{PREFIX}{number + 1}"
        if _take(spark, own, os.path.join(root, version)):
            return version


def _take(spark: SparkSession, own: str, target: str) -> bool:
    """Rename a folder unless the target exists."""
    jvm = spark.sparkContext._jvm
    fs, path = _folder(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(_child(spark, own)), fs.makeQualified(path), options)
        return True
    except Py4JJavaError as error:
        if not fs.exists(path):
            raise error
        return False


def current_version(spark: SparkSession, root: str) -> str | None:
    number = newest_complete(spark, root)
    return None if number is None else f"{PREFIX}{number}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table written with ``write_version``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no current version under {root}")
    return spark.read.parquet(os.path.join(root, version))

"""Session construction and the few session-level settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (all stored timestamps are UTC),
# adaptive execution for runtime re-planning, skew splitting and partition
# coalescing, and Arrow for the few vectorised Python functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stagecraft", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, object
    store) and is used as is.  Only a session without the setting -- a local
    run or a test -- gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stagecraft-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return os.path.join(ensure_checkpoint_dir(spark), *parts)


# Version of the table layout written by this library; folders of another
# layout are never mixed with this one.
LAYOUT_VERSION = "layout4"


def default_output(spark: SparkSession, name: str, source: str) -> str:
    """Default folder of an output table derived from the tables in
    ``source``: one per layout, output name and source folder."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return scratch_path(spark, "warehouse", LAYOUT_VERSION, name, tag)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Deployments that install the package on every executor need nothing; for
    a session started from a source checkout the package is zipped once and
    shipped with ``addPyFile`` (what ``--py-files`` does), so that its
    vectorised functions can run in the workers.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="stagecraft-lib-"), "stagecraft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def ship_library_to_active_session() -> None:
    """Ship the package to the workers of the active session, if any (for
    Column functions that run Python in the workers)."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_library(spark)


def ensure_utc(spark: SparkSession) -> None:
    """Stored timestamps are UTC and date texts are read as UTC: pin the
    session time zone so parsing and formatting never shift by a local offset."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")

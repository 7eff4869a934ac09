"""Table and schema lifecycle in the session catalog.

Schemas are Spark databases; staging and final tables are catalog tables.
Shared schemas are never dropped, and an organisation schema is dropped only
when it holds no table (RESTRICT).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHARED_SCHEMAS = ("staging", "data", "default")
WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def _quoted(*names: str) -> str:
    """A name for SQL text, whatever characters it holds."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create the schema when it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(schema)}")


def schema_exists(spark: SparkSession, schema: str) -> bool:
    return schema.lower() in (d.name.lower() for d in spark.catalog.listDatabases())


def table_exists(spark: SparkSession, schema: str, table: str) -> bool:
    return spark.catalog.tableExists(_quoted(schema, table))


def drop_schema_if_empty(spark: SparkSession, schema: str) -> bool:
    """Drop an organisation schema that holds no table; shared ones never.

    Returns whether it was dropped.
    """
    if schema in SHARED_SCHEMAS or not schema_exists(spark, schema):
        return False
    if spark.catalog.listTables(_quoted(schema)):
        return False
    spark.sql(f"DROP DATABASE IF EXISTS {_quoted(schema)} RESTRICT")
    return True


def drop_table(spark: SparkSession, schema: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(schema, table)}")


def write_table(df: DataFrame, schema: str, table: str, if_exists: str = "fail") -> int:
    """Write a table with ``if_exists`` in fail / replace / append and return
    its row count read back from the written table.

    An empty result is refused before anything is written.
    """
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}")
    if df.isEmpty():
        raise ValueError("no rows to write")
    spark = df.sparkSession
    ensure_schema(spark, schema)
    name = _quoted(schema, table)
    df.write.mode(WRITE_MODES[if_exists]).format("parquet").saveAsTable(name)
    return spark.table(name).count()

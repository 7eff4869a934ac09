"""Readers of source files and databases into staging rows.

* CSV: every field stays text (types are chosen later by casts), the header
  gives the names, and the encoding is given per read.
* GeoJSON FeatureCollections: one row per feature, properties flattened,
  geometry kept as its JSON text.
* Database tables: a JDBC read split into ranges of a numeric column, so the
  copy runs in parallel and needs no LIMIT/OFFSET paging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagecraft.sources.landed import csv_rows, decode_body


# Charsets the CSV reader of Spark decodes itself.
SPARK_CSV_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


def read_csv_text(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8",
                  separator: str = ",") -> DataFrame:
    """CSV files as text columns, read by header name without type inference.

    Charsets Spark's CSV reader lacks (windows-1252) are decoded from the
    file bytes instead, one file per task.
    """
    if encoding.lower() not in SPARK_CSV_CHARSETS:
        files = spark.read.format("binaryFile").load(path)
        text = decode_body(F.col("content"), F.lit(encoding.lower()))
        rows = csv_rows(files.select(text.alias("text")), columns)
        # Same null rule as Spark's CSV reader: an empty field is null.
        return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.option("header", True).option("encoding", encoding).option("sep", separator)
            .option("mode", "PERMISSIVE").option("enforceSchema", False).schema(schema).csv(path))


def read_geojson_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection files (always UTF-8)."""
    schema = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("geometry", T.StringType()),
            T.StructField("properties", properties),
        ]))),
    ])
    raw = spark.read.option("multiLine", True).schema(schema).json(path)
    feats = raw.select(F.posexplode("features").alias("feature_index", "f"))
    return feats.select("feature_index", F.col("f.id").alias("feature_id"),
                        F.col("f.geometry").alias("geometry_json"), "f.properties.*")


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """A source database table read in ``partitions`` parallel ranges of a
    numeric column (filters and projections are pushed into the database)."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})

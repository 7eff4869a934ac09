"""Landed downloads: encoding detection and CSV decoding of stored bodies.

Each landed file is one row with its bytes in ``body``.  Encoding detection
looks at a fixed-size sample with JVM byte functions; UTF-8 and UTF-16 are
decoded by Spark, and only windows-1252 bodies (not a Spark charset) go
through an Arrow-batched pandas UDF.  Lines, header and fields are then split
with array functions, so each file is handled inside one row and no window or
shuffle is needed to number its lines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from stagecraft.session import ship_library_to_active_session

# Bytes of a body examined to guess its encoding.
SAMPLE_BYTES = 262_144
UTF8_BOM = "EFBBBF"
UTF16_BOMS = ["FFFE", "FEFF"]
# Columns a landed CSV of this platform carries.
CSV_COLUMNS = ["nom", "ville", "x", "y", "montant", "actif", "date"]


def _head_hex(b: Column, n: int) -> Column:
    return F.hex(F.substring(b, 1, n))


def _valid_utf8_sample(sample: Column) -> Column:
    """Valid UTF-8 once an incomplete character cut at the very end is ignored."""
    n = F.length(sample)

    def cut(k):
        return F.is_valid_utf8(F.substr(sample, F.lit(1), n - k).cast("string"))

    def byte_at_end(k):
        # Byte value k positions from the end (1 = last byte).
        return F.conv(F.hex(F.substr(sample, n - k + 1, F.lit(1))), 16, 10).cast("int")

    def cont(k):
        return (byte_at_end(k) >= 0x80) & (byte_at_end(k) < 0xC0)

    lead2 = (byte_at_end(1) >= 0xC2) & (byte_at_end(1) <= 0xF4)
    lead3 = (byte_at_end(2) >= 0xE0) & (byte_at_end(2) <= 0xF4) & cont(1)
    lead4 = (byte_at_end(3) >= 0xF0) & (byte_at_end(3) <= 0xF4) & cont(2) & cont(1)
    whole = F.is_valid_utf8(sample.cast("string"))
    return (whole
            | ((n >= 1) & lead2 & cut(1))
            | ((n >= 2) & lead3 & cut(2))
            | ((n >= 3) & lead4 & cut(3)))


def body_encoding(body: Column) -> Column:
    """Encoding label that a whole body is decoded by: as ``detect_encoding``, but UTF-8 only if all of it is."""
    return (F.when(_head_hex(body, 3) == UTF8_BOM, F.lit("utf-8-sig"))
            .when(_head_hex(body, 2).isin(UTF16_BOMS), F.lit("utf-16"))
            .when(F.is_valid_utf8(body.cast("string")), F.lit("utf-8"))
            .otherwise(F.lit("windows-1252")))


def detect_encoding(body: Column) -> Column:
    """Encoding label of a body from its first SAMPLE_BYTES bytes:
    'utf-8-sig', 'utf-16', 'utf-8' or 'windows-1252'."""
    sample = F.substring(body, 1, SAMPLE_BYTES)
    return (F.when(_head_hex(body, 3) == UTF8_BOM, F.lit("utf-8-sig"))
            .when(_head_hex(body, 2).isin(UTF16_BOMS), F.lit("utf-16"))
            .when(_valid_utf8_sample(sample), F.lit("utf-8"))
            .otherwise(F.lit("windows-1252")))


@pandas_udf(StringType())
def _decode_cp1252(b: pd.Series) -> pd.Series:
    return b.map(lambda v: None if v is None else bytes(v).decode("cp1252", errors="replace"))


@pandas_udf(StringType())
def _decode_utf16(b: pd.Series) -> pd.Series:
    """A character cut off at the end becomes U+FFFD instead of ending the job."""
    return b.map(lambda v: None if v is None else bytes(v).decode("utf-16", errors="replace"))


def decode_body(body: Column, encoding: Column) -> Column:
    """Text of a body in its detected encoding; byte-order marks dropped."""
    ship_library_to_active_session()
    n = F.length(body)
    return (F.when(encoding == "utf-8-sig", F.substr(body, F.lit(4), n).cast("string"))
            .when(encoding == "utf-16", _decode_utf16(F.when(encoding == "utf-16", body)))
            .when(encoding == "utf-8", body.cast("string"))
            .otherwise(_decode_cp1252(F.when(encoding == "windows-1252", body))))


def csv_rows(files: DataFrame, columns: list[str] = CSV_COLUMNS) -> DataFrame:
    """One row per data line of each decoded CSV text (column ``text``).

    Lines end at LF (a trailing CR is dropped) and empty lines are skipped;
    the first line is the header and the separator is ';' when the header
    holds one, else ','.  Fields are matched to the header by name and kept as
    text; missing ones are null, extra ones dropped.
    """
    lines = F.filter(F.transform(F.split(F.col("text"), "\n"), lambda l: F.regexp_replace(l, "\r\\z", "")),
                     lambda l: l != "")
    staged = files.withColumn("_lines", lines)
    header = F.try_element_at(F.col("_lines"), F.lit(1))
    sep = F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))
    staged = staged.withColumn("_sep", sep).withColumn(
        "_header", F.split(header, F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(",")), -1))
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    exploded = staged.select("*", F.posexplode(data).alias("_pos", "_line"))
    fields = F.split(F.col("_line"), F.col("_sep"), -1)
    out = [(F.col("_pos") + 1).cast("int").alias("line_no")]
    for c in columns:
        idx = F.array_position(F.col("_header"), c).cast("int")
        out.append(F.when(idx > 0, F.try_element_at(fields, idx)).alias(c))
    keep = [c for c in files.columns if c != "text"]
    return exploded.select(*keep, *out)

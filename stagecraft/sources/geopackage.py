"""GeoPackage feature geometry blobs: binary header, then standard WKB.

Header: 'GP' magic, version byte, flags byte (bit 0 byte order of the header,
bits 1-3 envelope kind, bit 4 empty geometry), SRID as int32, then an
optional envelope of 4, 6 or 8 doubles.  The header is read with JVM byte
functions; only the WKB that follows goes through the WKB decoder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecraft.functions.geometry import geometry_summary

MAGIC_HEX = "4750"
# Envelope kind (flags bits 1-3) -> envelope length in bytes.
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def _byte(blob: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(blob, pos, 1)), 16, 10).cast("int")


def _int32(blob: Column, pos: int, little: Column) -> Column:
    h = F.hex(F.substring(blob, pos, 4))
    swapped = F.concat(F.substr(h, F.lit(7), F.lit(2)), F.substr(h, F.lit(5), F.lit(2)),
                       F.substr(h, F.lit(3), F.lit(2)), F.substr(h, F.lit(1), F.lit(2)))
    unsigned = F.conv(F.when(little, swapped).otherwise(h), 16, 10).cast("long")
    return F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned).cast("int")


def decode_blob(blob: Column) -> Column:
    """Struct (valid, srid, empty, geometry summary) of a GeoPackage blob."""
    flags = _byte(blob, 4)
    little = flags.bitwiseAND(1) == 1
    kind = F.shiftright(flags, 1).bitwiseAND(7)
    env = None
    for k, n in ENVELOPE_BYTES.items():
        env = F.when(kind == k, F.lit(n)) if env is None else env.when(kind == k, F.lit(n))
    valid = (F.hex(F.substring(blob, 1, 2)) == MAGIC_HEX) & env.isNotNull() & (F.length(blob) >= 8)
    wkb = F.substr(blob, F.lit(9) + env, F.length(blob))
    summary = geometry_summary(F.lower(F.hex(wkb)))
    return F.when(valid, F.struct(
        _int32(blob, 5, little).alias("srid"),
        (flags.bitwiseAND(16) == 16).alias("empty"),
        summary.alias("geometry"),
    ))

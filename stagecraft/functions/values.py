"""Value parsing of staged text: numbers, booleans, dates and text.

Staged sources keep every field as text; these Column builders turn it into
typed values with fixed, documented rules (no guessing per chunk of rows), so
the same text always gives the same value whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' and more
# digits, or '.' and digits, then an optional exponent.  Suffixes such as
# '1d', decimal commas, 'nan' and 'inf' are not numbers.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Words read as true and as false by the boolean cast (after trimming and
# lower-casing).
TRUE_WORDS = ["true", "1", "yes", "on", "t", "y"]
FALSE_WORDS = ["false", "0", "no", "off", "f", "n"]

# Accepted date layouts of the date cast, in order: yyyy-MM-dd (midnight),
# yyyy-MM-ddTHH:mm:ss and yyyy-MM-dd HH:mm:ss, read as UTC.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss"]
# Exact text shape shared by the three layouts; calendar validity is checked
# by a strict parse of the text normalised to the last layout.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; null for null."""
    return strip_ws(c).rlike(PLAIN_NUMBER_PATTERN)


def to_number(c: Column) -> Column:
    """Plain decimal number text to double; anything else (and null) to null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def to_boolean(c: Column) -> Column:
    """Text to boolean by the fixed true/false word lists; other text is null."""
    w = F.lower(strip_ws(c))
    return F.when(w.isin(TRUE_WORDS), F.lit(True)).when(w.isin(FALSE_WORDS), F.lit(False))


def numeric_to_boolean(c: Column) -> Column:
    """Number to boolean by truthiness: zero is false; null stays null."""
    return c != F.lit(0)


def to_timestamp_fixed(c: Column) -> Column:
    """Date text to a UTC timestamp by the layouts of DATE_FORMATS.

    The text must have the exact shape of a layout and be a real calendar
    date; bare years, day-first dates and impossible dates are null.
    """
    t = strip_ws(c)
    normalised = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(F.translate(t, "T", " "))
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss")))


def to_text(c: Column) -> Column:
    """Any value to text; null stays null (never the text 'None')."""
    return c.cast("string")


def cast_column(c: Column, cast_type: str, source_label: str) -> Column | None:
    """Cast a column to one of the four user-facing types.

    ``source_label`` is the column's current user-facing type.  Returns None
    when the cast cannot be done, in which case the column stays as it is.
    """
    if cast_type == "text":
        return to_text(c)
    if cast_type == "numeric":
        if source_label == "numeric":
            return c.cast("double")
        if source_label == "boolean":
            return c.cast("double")
        return to_number(c.cast("string"))
    if cast_type == "boolean":
        if source_label == "numeric":
            return numeric_to_boolean(c)
        if source_label == "boolean":
            return c
        return to_boolean(c.cast("string"))
    if cast_type == "date":
        if source_label == "date":
            return c.cast("timestamp")
        if source_label == "text":
            return to_timestamp_fixed(c)
        return None
    return None


def nan_to_default(c: Column, default: float) -> Column:
    """Replace null and NaN by a default value."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(default).cast("double"))


def iso_text(ts: Column) -> Column:
    """UTC timestamp as ISO text ``yyyy-MM-ddTHH:mm:ss`` with ``.ffffff`` only
    when the microseconds are non-zero, without zone suffix."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(),
                  F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros)))

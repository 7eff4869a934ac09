"""Re-reading text as if its UTF-8 bytes were in another encoding.

Sources decoded with the wrong charset show typical artefacts ('Ã©' for 'é').
Re-encoding reproduces (or, applied in reverse, repairs) them.  ISO-8859-1 is
a built-in Spark charset and stays in the JVM; windows-1252 is not, so it goes
through an Arrow-batched pandas UDF that replaces undefined bytes by U+FFFD.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from stagecraft.session import ship_library_to_active_session

_BUILTIN = {"iso-8859-1": "ISO-8859-1", "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1"}
_PYTHON_CODECS = {"windows-1252": "cp1252", "cp1252": "cp1252"}


@pandas_udf(StringType())
def _utf8_as_cp1252(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else v.encode("utf-8").decode("cp1252", errors="replace"))


def reencode_utf8_as(c: Column, encoding: str) -> Column:
    """Decode the UTF-8 bytes of a text column as ``encoding``; null stays null."""
    key = encoding.lower()
    if key in _BUILTIN:
        return F.decode(F.encode(c, "UTF-8"), _BUILTIN[key])
    if key in _PYTHON_CODECS:
        ship_library_to_active_session()
        return _utf8_as_cp1252(c)
    raise ValueError(f"unsupported single-byte encoding {encoding!r}")

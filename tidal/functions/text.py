"""Text helpers expressed as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(col: str | Column, sep: str = " ") -> Column:
    """Tokens of a line cut at every ``sep``, with trailing separators dropped.

    Matches the common "split and drop trailing empty tokens" rule: leading and
    doubled separators give empty tokens, an empty string gives one empty token,
    and a string of only separators gives none.  A null line gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    escaped = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, escaped, -1)))

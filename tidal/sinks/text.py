"""Delimited text export without quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delimited_lines(df: DataFrame, cols: Sequence[str], sep: str = "_") -> DataFrame:
    """One ``line`` per row: the columns as decimal text joined by ``sep``.

    No header, quoting or escaping, even when a value contains ``sep``; a null
    is an empty field (``concat_ws`` alone would skip it and shift the fields).
    """
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                        for c in cols]).alias("line"))


def export_delimited(df: DataFrame, cols: Sequence[str], path: str, sep: str = "_") -> None:
    """Append the rows as plain text files under ``path``, one line per row."""
    delimited_lines(df, cols, sep).write.mode("append").option("lineSep", "\n").text(path)

"""Jobs over lines of free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions.text import split_keep_inner
from tidal.sources.tables import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    """The text lines with their declared schema."""
    return read_table(spark, base, "text_lines")


def line_tokens(df: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """One row per token: ``key``, ``pos`` (0-based) and ``token``.

    Lines are cut at every single space after trailing spaces are removed;
    nothing is lower-cased or normalised.  Null lines give no rows.
    """
    return df.select(key, F.posexplode(split_keep_inner(line, " ")).alias("pos", "token"))


def word_counts(df: DataFrame, line: str = "line") -> DataFrame:
    """Exact, case-sensitive word counts (partial counts are combined map-side,
    so a very frequent word costs no more than a rare one)."""
    return df.select(F.explode(split_keep_inner(line, " ")).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every line with its position."""
    return line_tokens(lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact word counts over all lines."""
    return word_counts(lines(spark, base))


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------

_TOKENS = """CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest({_TOKENS}) AS word FROM text_lines WHERE line IS NOT NULL) GROUP BY word"""

TOKENS_SQL = f"""
WITH p AS (SELECT line_id, {_TOKENS} AS toks FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM p, range(1, len(toks) + 1) r(i)"""

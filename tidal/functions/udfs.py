"""User-defined functions: scalar, table, aggregate, table-aggregate and per-task map.

Scalar and table functions are SQL functions (``CREATE TEMPORARY FUNCTION``), so
they run inside the JVM like built-ins and are callable by name from SQL,
including ``LATERAL``.  Aggregates written in Python run as Arrow-batched pandas
functions over bounded portions of each group, so a hot key never reaches Python
as one huge group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType


# --- scalar ----------------------------------------------------------------------


def utf16_length(col: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def register_utf16_length(spark: SparkSession, name: str = "utf16_length") -> str:
    """Register :func:`utf16_length` as a SQL function; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              "RETURN CAST(octet_length(encode(s, 'UTF-16LE')) / 2 AS INT)")
    return name


# --- table function -----------------------------------------------------------------


def register_split_pieces(spark: SparkSession, name: str = "split_pieces", sep: str = "_") -> str:
    """Register a table function ``name(s)`` returning ``(pos, piece)`` rows.

    ``s`` is cut at every ``sep`` after trailing separators are removed; leading
    or doubled separators give empty pieces, a string of only separators gives
    none, and an empty string gives one empty piece.  Use it as
    ``... , LATERAL name(col)`` (inner) or ``LEFT JOIN LATERAL name(col) ON TRUE``.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
        RETURNS TABLE (pos INT, piece STRING)
        RETURN SELECT p.pos, p.col AS piece FROM (SELECT posexplode(
            CASE WHEN s IS NULL THEN array()
                 WHEN s = '' THEN array('')
                 WHEN trim(TRAILING '{sep}' FROM s) = '' THEN array()
                 ELSE split(trim(TRAILING '{sep}' FROM s), '{sep}', -1) END)) p""")
    return name


def split_pieces(col: str | Column, sep: str = "_") -> Column:
    """Inline form of the registered table function: an array of the pieces.

    Use with ``posexplode`` (inner) or ``posexplode_outer`` (left form); it runs
    as a per-row generator, without the join over distinct inputs that Spark
    plans for a correlated ``LATERAL`` call.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c.isNull(), F.array().cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, sep, -1)))


# --- aggregate -----------------------------------------------------------------------


def register_mean(spark: SparkSession, name: str = "mean_level") -> str:
    """Register the aggregate ``name(value)``, the mean of the values that are not null (null
    without any), and ``name_state(value)``, its accumulator: an array of their sum and number.

    Spark hands a Python aggregate all values of a group at once.  Groups of any size go
    through :func:`mean_by`, which gathers states of bounded portions.
    """

    @pandas_udf("array<double>")
    def state(values: pd.Series) -> list[float]:
        return [float(values.sum()), float(values.count())]

    @pandas_udf("double")
    def mean(values: pd.Series) -> float:
        return float(values.sum()) / float(values.count()) if values.count() else None

    spark.udf.register(f"{name}_state", state)
    spark.udf.register(name, mean)
    return name


def mean_by(df: DataFrame, keys: Sequence[str], value: str, spread: str, rows: int, out: str,
            name: str = "mean_level", portion: int = 1_000_000) -> DataFrame:
    """The registered mean of ``value`` per group, with no more than about ``portion`` values in one call.

    ``rows`` bounds the size of ``df``.  Larger inputs are cut by the hash of the column ``spread``.
    """
    register_mean(df.sparkSession, name)
    if rows <= portion:
        return df.groupBy(*keys).agg(F.expr(f"{name}({value})").alias(out))
    cut = F.pmod(F.xxhash64(spread), F.lit(math.ceil(rows / portion))).alias("_portion")
    states = df.groupBy(*keys, cut).agg(F.expr(f"{name}_state({value})").alias("_state"))
    total, number = F.sum(F.col("_state")[0]), F.sum(F.col("_state")[1])
    return states.groupBy(*keys).agg(F.when(number > 0, total / number).alias(out))


# --- table aggregate ------------------------------------------------------------------


def table_aggregate(df: DataFrame, keys: Sequence[str],
                    accumulate: Callable[[pd.DataFrame], pd.DataFrame],
                    emit: Callable[[pd.DataFrame], pd.DataFrame],
                    state_schema: StructType | str, out_schema: StructType | str) -> DataFrame:
    """A user table-aggregate: many output rows per group from an accumulator.

    ``accumulate`` turns rows (of any number of keys, a pandas frame) into a
    bounded state per key, keeping ``keys`` as columns; it runs first on each
    input batch (map-side, no shuffle) and then over the collected states of
    each key.  ``emit`` turns one key's final state into output rows.
    """
    keys = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield accumulate(pdf)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return emit(accumulate(pdf))

    return df.mapInPandas(partial, state_schema).groupBy(*keys).applyInPandas(final, out_schema)


def top_n_accumulator(n: int, value: str, keys: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Keep the ``n`` largest values of each key, duplicates kept."""
    keys = list(keys)

    def accumulate(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values(keys + [value], ascending=[True] * len(keys) + [False])
        return ordered.groupby(keys, sort=False).head(n)
    return accumulate


def top_n_emitter(n: int, value: str, key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Emit ``(key, value, rank)`` for the top ``n``; equal values take both ranks."""
    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf.sort_values(value, ascending=False).head(n)
        return pd.DataFrame({key: top[key].to_numpy(), "value": top[value].to_numpy(),
                             "rank": range(1, len(top) + 1)})
    return emit


# --- per-task map with set-up and tear-down --------------------------------------------


def map_with_setup(df: DataFrame, fn: Callable[[pd.DataFrame, Any, TaskContext], pd.DataFrame],
                   schema: StructType | str,
                   setup: Callable[[TaskContext], Any] = lambda ctx: None,
                   teardown: Callable[[Any, TaskContext], None] = lambda state, ctx: None) -> DataFrame:
    """Map each batch with ``fn(batch, state, task)``.

    ``setup`` runs once per task before its first batch and ``teardown`` once
    after the last, also when the task fails.  ``task`` is the Spark task
    context (partition id, attempt number, task attempt id).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        state = setup(ctx)
        try:
            for pdf in batches:
                yield fn(pdf, state, ctx)
        finally:
            teardown(state, ctx)

    return df.mapInPandas(run, schema)

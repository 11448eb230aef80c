"""Running (per-record) aggregates per key in arrival order.

Every operator returns one row per input row.  They are built on the segmented
scan in :mod:`tidal.operators.segments`, so a hot key is split over many tasks.
``width`` is the segment width in units of the order column; ``None`` derives it
from the data (one small aggregate job).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidal.operators.segments import SEG, null_safe_keys, plan_segments, running, scan, segment_of, whole_segment


def _segment(df: DataFrame, order_col: str, width: int | None, key: str = "id"):
    if width:
        return segment_of(order_col, width)
    return plan_segments(df, [key], order_col)


def rolling_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                out: str = "running_sum", width: int | None = None) -> DataFrame:
    """64-bit running sum of the non-null values; null while all are null."""
    return running(df, [key], [order], _segment(df, order, width, key),
                   {out: ("sum", F.col(value).cast("long"))}).drop(SEG)


def rolling_avg(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                out: str = "running_avg", width: int | None = None) -> DataFrame:
    """Running mean from a (sum, count) accumulator; null before any value."""
    res = running(df, [key], [order], _segment(df, order, width, key),
                  {"_s": ("sum", F.col(value).cast("long")), "_n": ("count", F.col(value))})
    return res.withColumn(out, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))) \
        .drop("_s", "_n", SEG)


def rolling_max(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                keep: str = "ts", width: int | None = None) -> DataFrame:
    """Running maximum of ``value``; ``keep`` stays as on the key's first record."""
    res = running(df, [key], [order], _segment(df, order, width, key), {
        f"max_{value}": ("max", F.col(value)),
        "_first": ("min", F.struct(F.col(order).alias("o"), F.col(keep).alias("v"))),
    })
    return res.withColumn(f"first_{keep}", F.col("_first.v")).drop("_first", SEG)


def rolling_max_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   fields: Sequence[str] = ("seq", "ts", "vc"), earliest_wins: bool = True,
                   prefix: str = "max_", width: int | None = None) -> DataFrame:
    """The whole record holding the running maximum of ``value``.

    Ties go to the earlier record when ``earliest_wins`` (else to the later one).
    Records with a null ``value`` never hold the maximum.
    """
    tie = -F.col(order) if earliest_wins else F.col(order)
    best = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("_v"), tie.alias("_t"), *[F.col(f).alias(f) for f in fields]))
    res = running(df, [key], [order], _segment(df, order, width, key), {"_best": ("max", best)})
    for f in fields:
        res = res.withColumn(f"{prefix}{f}", F.col(f"_best.{f}"))
    return res.drop("_best", SEG)


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq",
                   first_of: str = "ts", max_of: str = "vc", width: int | None = None) -> DataFrame:
    """The demo fold: keep the first record's ``first_of`` and the largest ``max_of``.

    A fold ``acc, v -> (acc.first, max(acc.max, v.max))`` is associative, so it
    runs as two running aggregates; a null never replaces a value.
    """
    res = running(df, [key], [order], _segment(df, order, width, key), {
        "_first": ("min", F.struct(F.col(order).alias("o"), F.col(first_of).alias("v"))),
        f"acc_{max_of}": ("max", F.col(max_of)),
    })
    return res.withColumn(f"acc_{first_of}", F.col("_first.v")).drop("_first", SEG)


def previous_value(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   out: str = "prev", width: int | None = None) -> DataFrame:
    """The value of the key's previous record (null for the first)."""
    res = running(df, [key], [order], _segment(df, order, width, key),
                  {"_prev": ("max", F.struct(F.col(order).alias("o"), F.col(value).alias("v")))},
                  inclusive=False)
    return res.withColumn(out, F.col("_prev.v")).drop("_prev", SEG)


def retract_changelog(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                      width: int | None = None) -> DataFrame:
    """Changelog of a running sum: an add row per change, preceded by a retract of
    the old total for every change after the key's first.

    A record changes the total unless its value is null or 0.
    """
    changes = df.where(F.col(value).isNotNull() & (F.col(value) != 0))
    res = running(changes, [key], [order], _segment(changes, order, width, key), {
        "_total": ("sum", F.col(value).cast("long")),
        "_nth": ("count", F.lit(1)),
    })
    rows = F.when(F.col("_nth") == 1, F.array(
        F.struct(F.lit(True).alias("is_add"), F.col("_total").alias("vc_sum")))
    ).otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("_total") - F.col(value)).alias("vc_sum")),
        F.struct(F.lit(True).alias("is_add"), F.col("_total").alias("vc_sum"))))
    return res.select(F.col(key), F.col(order).alias("change_seq"), F.inline(rows))


def running_top_n(df: DataFrame, n: int = 3, key: str = "id", order: str = "seq",
                  value: str = "vc", out: str = "top3", width: int | None = None) -> DataFrame:
    """For every record, the key's ``n`` largest values so far, descending, duplicates kept.

    The largest is a running maximum.  What it displaces or holds back, the smaller of each
    value and the maximum before it, has the second largest as its running maximum, and so on.
    """
    segment = _segment(df, order, width, key)
    split = str(segment) != str(whole_segment())
    rows, keys = null_safe_keys(df.select(key, order, F.col(value).alias("_v0")).withColumn(SEG, segment), [key])
    for i in range(n):
        rows = scan(rows, keys, [order], {f"_before{i}": ("max", F.col(f"_v{i}"))}, split, inclusive=False)
        given, before = F.col(f"_v{i}"), F.col(f"_before{i}")
        rows = rows.withColumns({f"_top{i}": F.greatest(given, before),
                                 f"_v{i + 1}": F.when(given.isNotNull() & before.isNotNull(), F.least(given, before))})
    return rows.select(order, key, F.array_compact(F.array(*[f"_top{i}" for i in range(n)])).alias(out))


def rolling_min(df: DataFrame, key: str = "id", order: str = "seq", time: str = "ts", value: str = "vc",
                width: int | None = None) -> DataFrame:
    """Running minimum per key, with the key's first time and the records that hold the minimum.

    ``early_*`` is the first record with the minimum so far, ``late_*`` the latest one.  All
    but ``first_*`` are null until the key has a value.
    """
    present = F.col(value).isNotNull()
    res = running(df, [key], [order], _segment(df, order, width, key), {
        "_first": ("min", F.struct(order, time)),
        "_early": ("min", F.when(present, F.struct(value, order, time))),
        "_late": ("min", F.when(present, F.struct(value, (-F.col(order)).alias("back"), time))),
    })
    return res.select(
        order, key, F.col(f"_early.{value}").alias(f"min_{value}"), F.col(f"_first.{time}").alias(f"first_{time}"),
        F.col(f"_early.{order}").alias(f"early_{order}"), F.col(f"_early.{time}").alias(f"early_{time}"),
        (-F.col("_late.back")).alias(f"late_{order}"), F.col(f"_late.{time}").alias(f"late_{time}"))


def group_totals(df: DataFrame, key: str = "id", value: str = "vc") -> DataFrame:
    """Per-key 64-bit total of the non-null values and the row count."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(f"{value}_sum"),
                               F.count(F.lit(1)).alias("readings"))


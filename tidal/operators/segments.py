"""Skew-proof ordered scans over keyed data.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a sensor that holds a third of the data becomes one straggler task
that may not fit in memory.  The operators here cut each key's order range into
segments: the window runs over ``(key, segment)``, a small per-segment summary
is scanned to give each segment the aggregate of everything before it (the
carry), and the carry is joined back on ``(key, segment)``.  The join reuses the
window's hash partitioning, so the large side is shuffled once, exactly as for
the plain window, while no task holds more than one segment of one key.

Supported running aggregates are those with an associative merge: ``sum``,
``count``, ``max`` and ``min`` (the last two also over structs, which gives
``max_by`` and ``min_by`` with an explicit tie rule).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
DEFAULT_ROWS_PER_SEGMENT = 2_000_000

_SUMMARY = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


# The segment of keys that stay whole.
WHOLE = -(1 << 62)
MAX_HOT_KEYS = 1000
# Sampled rows per ``rows_per_segment`` rows.
SAMPLED = 50


def plan_segments(df: DataFrame, keys: Sequence[str], order_col: str | Column,
                  rows_per_segment: int | None = None, max_hot: int = MAX_HOT_KEYS) -> Column:
    """A segment column that splits only keys too big for one task.

    Inputs up to ``rows_per_segment`` rows (default :data:`DEFAULT_ROWS_PER_SEGMENT`) get
    a single segment.  Otherwise a Bernoulli sample finds the keys that hold at least
    about that many rows.  Only those are cut, at quantiles of their own order values, so
    stray values do not stretch the segments; every other key stays whole.  With more than
    ``max_hot`` such keys all are cut, at quantiles of the whole input.  The choice only
    affects cost: results are the same for any segmentation.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    return plan_cuts(df, keys, order, rows_per_segment, max_hot)(order)


def plan_cuts(df: DataFrame, keys: Sequence[str], order: Column, rows_per_segment: int | None = None,
              max_hot: int = MAX_HOT_KEYS, apart: int = 0) -> Callable[[Column], Column]:
    """:func:`plan_segments` as a function that gives the segment of any order value.

    Cuts are more than ``apart`` from each other, so that two values at most that far apart
    lie in the same segment or in neighbouring ones.
    """
    keys = list(keys)
    rows_per_segment = rows_per_segment or DEFAULT_ROWS_PER_SEGMENT
    whole = lambda at: whole_segment()
    total = df.count()
    if total <= rows_per_segment:
        return whole
    fraction = min(1.0, SAMPLED / rows_per_segment)
    sample = df.select(*keys, order.alias("_order")).where("_order is not null").sample(fraction=fraction, seed=17)
    cut_all = not keys
    if keys:
        hot = (sample.groupBy(*keys).count().where(F.col("count") >= SAMPLED // 2)
               .orderBy(F.col("count").desc()).limit(max_hot + 1).collect())
        if not hot:
            return whole
        cut_all = len(hot) > max_hot
    if cut_all:
        cuts = _spread(_quantiles(sample, [], total / rows_per_segment), apart)
        return lambda at: F.coalesce(place(at, cuts), F.lit(0)).cast("long")
    is_hot = F.lit(False)
    if len(keys) == 1:
        is_hot = F.coalesce(F.col(keys[0]).isin([r[0] for r in hot]), F.lit(False))
    else:
        for row in hot:
            match = F.lit(True)
            for k in keys:
                match = match & F.col(k).eqNullSafe(F.lit(row[k]))
            is_hot = is_hot | match
    cuts = _spread(_quantiles(sample.where(is_hot), keys, hot[0]["count"] / fraction / rows_per_segment), apart)
    return lambda at: F.when(is_hot, F.coalesce(place(at, cuts), F.lit(0))).otherwise(F.lit(WHOLE)).cast("long")


def whole_segment() -> Column:
    """The segment of an input that needs no cutting at all."""
    return F.lit(WHOLE).cast("long")


def _quantiles(sample: DataFrame, keys: list[str], pieces: float) -> list[int]:
    """Order values that cut each key's rows into about ``pieces`` equal parts."""
    shares = [i / math.ceil(pieces) for i in range(1, math.ceil(pieces))]
    if not shares:
        return []
    rows = sample.groupBy(*keys).agg(F.percentile_approx("_order", shares, 10_000).alias("cuts")).collect()
    return sorted({cut for row in rows for cut in row["cuts"] or []})


def _spread(cuts: list[int], apart: int) -> list[int]:
    """``cuts`` without those at most ``apart`` after the one kept before."""
    kept = []
    for cut in cuts:
        if not kept or cut - kept[-1] > apart:
            kept.append(cut)
    return kept


def place(order: Column, cuts: list[int]) -> Column:
    """How many of ``cuts`` are at most ``order``, by binary search."""
    if not cuts:
        return F.lit(0)
    bounds = F.array(*map(F.lit, cuts))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(bounds, found + step - 1) <= order, found + step).otherwise(found))


def segment_of(order_col: str | Column, width: int) -> Column:
    """Segment number of an order value for segments ``width`` wide."""
    col = F.col(order_col) if isinstance(order_col, str) else order_col
    return F.floor(col / F.lit(int(width))).cast("long")


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on same-named columns (which must not be null), keeping one copy.

    A plain equality join keeps the hash partitioning of its inputs usable, so
    a side already partitioned on ``cols`` is not shuffled again.
    """
    return left.join(right, on=list(cols), how=how)


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Stand-in key columns that are never null: each key with nulls replaced,
    plus one mask column recording which keys were null.  Grouping, windows and
    equality joins on the stand-ins treat null keys as one group each."""
    keys = list(keys)
    if not keys:
        return df, []
    cols, mask = [], F.lit(0)
    for i, k in enumerate(keys):
        filler = F.lit(0).cast(df.schema[k].dataType)
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(k), filler))
        mask = mask + F.when(F.col(k).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        cols.append(f"_k{i}")
    return df.withColumn("_kn", mask), cols + ["_kn"]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            segment: Column, aggs: dict[str, tuple[str, Column]],
            inclusive: bool = True, peers: bool = False, reverse: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``, split by ``segment``.

    ``aggs`` maps an output name to ``(kind, expression)``.  ``inclusive``
    includes the current row; otherwise the frame ends at the row before.
    ``peers`` uses a RANGE frame, so rows with equal order values share a
    result (requires a single order column, and ``segment`` must keep equal
    order values together).  ``segment`` must grow with ``order``.
    ``reverse`` scans from the last row backwards (aggregates over later rows).
    """
    base, keys = null_safe_keys(df.withColumn(SEG, segment), keys)
    split = str(segment) != str(whole_segment())
    return scan(base, keys, order, aggs, split, inclusive, peers, reverse).drop(*keys)


def scan(base: DataFrame, keys: Sequence[str], order: Sequence[str | Column], aggs: dict[str, tuple[str, Column]],
         split: bool, inclusive: bool = True, peers: bool = False, reverse: bool = False) -> DataFrame:
    """:func:`running` over rows that already have stand-in ``keys`` and a segment column.

    Several scans in a row share one shuffle, as the rows stay where they are.  ``split``
    says whether any key has more than one segment.
    """
    part = [*keys, SEG]
    for name, (_, expr) in aggs.items():
        base = base.withColumn(f"_in_{name}", expr)

    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*part).orderBy(*[c.desc() if reverse else c for c in cols])
    if peers:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    elif inclusive:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, -1)
    local = base
    for name, (kind, _) in aggs.items():
        local = local.withColumn(f"_loc_{name}", _SUMMARY[kind](f"_in_{name}").over(w))

    if not split:
        # Nothing is split: the window alone is the answer.
        out = local.withColumns({name: F.col(f"_loc_{name}") for name in aggs})
        return out.drop(*[c for c in out.columns if c.startswith(("_in_", "_loc_"))])

    # The summary covers split keys only, re-reads the columns it needs and combines
    # map-side, so its shuffle carries one partial row per task and segment.
    summary = base.where(F.col(SEG) != WHOLE).groupBy(*part).agg(
        *[_SUMMARY[kind](f"_in_{name}").alias(f"_tot_{name}") for name, (kind, _) in aggs.items()])
    seg_order = F.col(SEG).desc() if reverse else F.col(SEG)
    before = Window.partitionBy(*keys).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[
        _CARRY[kind](f"_tot_{name}").over(before).alias(f"_car_{name}")
        for name, (kind, _) in aggs.items()])

    out = join_on(local, carry, part)
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if kind == "sum":
            val = F.coalesce(loc + car, loc, car)
        elif kind == "count":
            val = loc + F.coalesce(car, F.lit(0))
        elif kind == "max":
            val = F.greatest(loc, car)
        else:
            val = F.least(loc, car)
        out = out.withColumn(name, val)
    drop = [c for c in out.columns if c.startswith(("_in_", "_loc_", "_car_"))]
    return out.drop(*drop)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              segment: Column, name: str = "pos") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (which must be unique per key)."""
    return running(df, keys, order, segment, {name: ("count", F.lit(1))}).drop(SEG)

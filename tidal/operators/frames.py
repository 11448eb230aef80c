"""Aggregates over moving frames of each key's rows, for keys of any size.

A frame reaches back from a row by time or by a number of rows, or covers everything before
it.  Keys too big for one task are cut at quantiles of their own times, and only the rows that
frames need across a cut are copied: those of the last span before it, or the last few rows if
these reach further back.  All frames of a call share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidal.operators.segments import SEG, WHOLE, null_safe_keys, plan_cuts, scan, whole_segment

CONTEXT = "_context"
_MOVING = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Frame:
    """``kind`` (sum, count, max, min or first) of ``value`` over one frame.

    ``span``: the rows up to ``span`` before this one's time, those of its own time included,
    whichever side of it they are on.  ``rows``: this row and the ``rows - 1`` before it.
    With neither, all rows before this one.  ``first`` needs ``rows``, and is null where there are fewer.
    """

    kind: str
    value: Column
    span: int | None = None
    rows: int | None = None


def add_frames(df: DataFrame, keys: Sequence[str], time: str, tie: str, frames: dict[str, Frame],
               rows_per_segment: int | None = None) -> DataFrame:
    """Add a column for each of ``frames``, over each key's rows in the order of ``(time, tie)``.

    ``time`` is an integer that is never null, and ``tie`` tells rows of the same time apart.
    Null keys form one group.  An aggregate over no value is null, a count zero.  Sums and
    counts cost the same for a frame of any size; the largest and smallest value of a frame are
    searched anew for each row.
    """
    span = max([f.span for f in frames.values() if f.span is not None], default=0)
    before = max([f.rows for f in frames.values() if f.rows is not None], default=1) - 1
    segment = plan_cuts(df, keys, F.col(time), rows_per_segment, apart=span)
    base, parts = null_safe_keys(df.withColumn(SEG, segment(F.col(time))), keys)
    base = base.withColumns({f"_of_{name}": frame.value for name, frame in frames.items()} | {CONTEXT: F.lit(False)})
    split = str(segment(F.col(time))) != str(whole_segment())
    if split:
        base = with_context(base, parts, time, tie, segment(F.col(time) + span), before)

    group = Window.partitionBy(*parts, SEG)
    in_order, by_time = group.orderBy(time, tie), group.orderBy(time)
    types = base.schema
    by_rows, by_span = {}, {}
    for name, frame in frames.items():
        value, integral = F.col(f"_of_{name}"), isinstance(types[f"_of_{name}"].dataType, IntegralType)
        if frame.rows is not None:
            by_rows[name] = moving(frame.kind, value, integral, in_order.rowsBetween, frame.rows - 1)
        elif frame.span is not None:
            by_span[name] = moving(frame.kind, value, integral, by_time.rangeBetween, frame.span)
    # The finer order comes first, so that one sort serves both.
    base = base.withColumns(by_rows).withColumns(by_span).where(~F.col(CONTEXT))
    earlier = {name: (f.kind, F.col(f"_of_{name}")) for name, f in frames.items() if f.span is None and f.rows is None}
    if earlier:
        base = scan(base, parts, [time, tie], earlier, split, inclusive=False)
    return base.select(*df.columns, *frames)


def moving(kind: str, value: Column, integral: bool, between, back: int) -> Column:
    """``kind`` of ``value`` from ``back`` before the current place up to it.

    Counts and sums of integers are what came in less what has left, so that no frame is added up twice.
    """
    def total(aggregate: Column, end: int) -> Column:
        return aggregate.over(between(Window.unboundedPreceding, end))

    if kind == "first":
        return F.first(value).over(between(-back, -back))
    if kind != "count" and not (kind == "sum" and integral):
        return _MOVING[kind](value).over(between(-back, Window.currentRow))
    count = total(F.count(value), Window.currentRow) - total(F.count(value), -back - 1)
    if kind == "count":
        return count
    left = F.coalesce(total(F.sum(value), -back - 1), F.lit(0))
    return F.when(count > 0, total(F.sum(value), Window.currentRow) - left)


def with_context(base: DataFrame, parts: list[str], time: str, tie: str, reach: Column, before: int) -> DataFrame:
    """``base`` with the rows that frames need from before their segment, marked as context.

    ``reach`` is the last segment with a row whose span can hold this one.  The last ``before``
    rows ahead of a cut are needed too, however old they are; few are, so they are found on
    their own and only where the span has not copied them already.
    """
    own = [c for c in base.columns if c not in (SEG, CONTEXT)]
    base = base.withColumn("_reach", reach)
    spread = base.select(*own, SEG, F.explode(F.sequence(SEG, "_reach")).alias("_to")).select(
        *own, F.col("_to").alias(SEG), (F.col("_to") > F.col(SEG)).alias(CONTEXT))
    if not before:
        return spread
    last = Window.partitionBy(*parts, SEG).orderBy(F.desc(time), F.desc(tie))
    tails = base.where(F.col(SEG) != WHOLE).withColumn("_from_end", F.row_number().over(last)) \
        .where(F.col("_from_end") <= before)
    key = Window.partitionBy(*parts)
    # A row counts among the last ones up to the segment of the row ``before`` places later.
    until = F.coalesce(F.lead(SEG, before).over(key.orderBy(time, tie)), F.max(SEG).over(key))
    tails = tails.withColumn("_until", until).where(F.col("_until") > F.col("_reach")).select(
        *own, F.explode(F.sequence(F.col("_reach") + 1, F.col("_until"))).alias(SEG), F.lit(True).alias(CONTEXT))
    return spread.unionByName(tails)

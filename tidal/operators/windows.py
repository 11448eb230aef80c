"""Time, session and count windows per key.

Time windows are Spark's own ``window`` grouping (partial aggregation before the
shuffle, so hot keys are pre-combined), by tasks whose number grows with the rows.
Sessions are merged intervals computed with segmented scans, so a key whose sessions
never end still spreads over many tasks.  Count windows are moving frames over each key's rows, read at
every row that completes one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidal.operators.frames import Frame, add_frames
from tidal.operators.segments import SEG, null_safe_keys, plan_segments, segment_of

# Rows that a task combines into time windows before they are moved.
ROWS_PER_TASK = 500_000


def millis(col: str | Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def seconds(col: str | Column) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def micros_of(col: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_seconds(col: str | Column, size_s: int) -> Column:
    """Start of the epoch-aligned UTC bucket of ``size_s`` seconds holding an epoch-seconds value.

    Arithmetic on the epoch value, so the result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c - F.pmod(c, F.lit(size_s)))


def floor_millis(col: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned UTC bucket of ``size_ms`` milliseconds (epoch-ms input)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c - F.pmod(c, F.lit(size_ms)))


def floor_timestamp(col: str | Column, size_s: int) -> Column:
    """Start of the epoch-aligned UTC bucket of ``size_s`` seconds holding a timestamp."""
    us = micros_of(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_s * 1_000_000)))


def time_windows(df: DataFrame, keys: Sequence[str], time: Column, size: str,
                 slide: str | None = None, offset: str | None = None,
                 aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate per key and event-time window ``[start, end)``.

    ``size``/``slide``/``offset`` are interval strings such as ``"5 seconds"``.
    A sliding window puts each row in ``size / slide`` windows; an offset shifts
    the epoch-aligned grid.  Windows are only produced where rows exist.

    Large tables are first dealt out evenly, since the groups that a task combines in memory
    would otherwise grow with the files it reads.
    """
    win = F.window(time, size, slide or size, offset) if offset else F.window(time, size, slide or size)
    tasks = 1 if df.isStreaming else math.ceil(df.count() / ROWS_PER_TASK)
    rows = df.repartition(tasks, *keys, time) if tasks > 1 else df
    out = rows.groupBy(*keys, win.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "_w")]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *rest)


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    aggs: Sequence[Column] = (), tie: Sequence[str] = (),
                    width: int | None = None) -> DataFrame:
    """Merge each key's intervals ``[start, end)`` that overlap or touch into sessions.

    ``start``/``end`` are long columns (for example epoch milliseconds).  In
    ``(start, *tie)`` order a row opens a session when its start lies after the
    largest end of all rows before it (its reach); each row belongs to the
    latest session opened at or before it.  Returns ``keys``,
    ``session_start`` (earliest start), ``session_end`` (latest end) and ``aggs``.

    One pass over ``(key, start-range segment)``: each segment computes its
    local reach and the latest locally opening start; a small per-segment table
    carries the reach and the latest true opening of earlier segments.  A local
    opening is a true one exactly when it lies beyond the carried reach, so the
    latest local opening is the row's session start if it exceeds the carried
    reach, and the carried opening otherwise.
    """
    keys = list(keys)
    seg = segment_of(start, width) if width else plan_segments(df, keys, start)
    base, sk = null_safe_keys(df.withColumn(SEG, seg), keys)
    part = sk + [SEG]
    order = [F.col(start), *[F.col(t) for t in tie]]
    w = Window.partitionBy(*part).orderBy(*order)
    local = base.withColumn(
        "_reach", F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    local = local.withColumn("_lopen", F.when(
        F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), F.col(start)))
    local = local.withColumn(
        "_latest", F.max("_lopen").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = local.groupBy(*part).agg(F.max(end).alias("_seg_end"),
                                       F.max("_lopen").alias("_seg_open"))
    before = Window.partitionBy(*sk).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_car_reach", F.max("_seg_end").over(before))
    carried = carried.withColumn("_true_open", F.when(
        F.col("_car_reach").isNull() | (F.col("_seg_open") > F.col("_car_reach")), F.col("_seg_open")))
    carried = carried.select(*part, "_car_reach",
                             F.max("_true_open").over(before).alias("_car_open"))

    tagged = local.join(carried, on=part, how="left")
    own = F.col("_latest").isNotNull() & (F.col("_car_reach").isNull()
                                          | (F.col("_latest") > F.col("_car_reach")))
    tagged = tagged.withColumn("_session", F.when(own, F.col("_latest")).otherwise(F.col("_car_open")))
    return tagged.groupBy(*keys, F.col("_session").alias("session_start")).agg(
        F.max(end).alias("session_end"), *aggs)


def gap_sessions(df: DataFrame, keys: Sequence[str], time: str, gap: int,
                 aggs: Sequence[Column] = (), tie: Sequence[str] = (),
                 width: int | None = None) -> DataFrame:
    """Sessions with a fixed inactivity gap on a long time column.

    A row more than ``gap`` after the previous row of its key starts a new
    session; a session spans ``[first, last + gap)``, so rows exactly one gap
    apart share a session.
    """
    spans = df.withColumn("_end", F.col(time) + F.lit(gap))
    return merge_intervals(spans, keys, time, "_end", aggs, tie, width)


def count_tumbling(df: DataFrame, n: int, key: str = "id", order: str = "seq",
                   value: str = "vc", rows_per_segment: int | None = None) -> DataFrame:
    """Every full group of ``n`` consecutive rows of a key; an incomplete tail never fires."""
    fired = _every(df, n, n, key, order, value, rows_per_segment, {
        f"first_{order}": Frame("first", F.col(order), rows=n)})
    return fired.select(key, F.expr(f"_pos div {n}").alias("group_no"), f"first_{order}",
                        F.col(order).alias(f"last_{order}"), f"{value}_sum")


def count_sliding(df: DataFrame, size: int, slide: int, key: str = "id", order: str = "seq",
                  value: str = "vc", rows_per_segment: int | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, aggregate that row and up to ``size - 1`` before it."""
    fired = _every(df, size, slide, key, order, value, rows_per_segment, {})
    return fired.select(key, F.col(order).alias(f"at_{order}"), F.least("_pos", F.lit(size)).cast("int").alias("rows"),
                        f"{value}_sum")


def _every(df: DataFrame, size: int, slide: int, key: str, order: str, value: str, rows_per_segment: int | None,
           frames: dict[str, Frame]) -> DataFrame:
    """Every ``slide``-th row of a key with its number ``_pos`` and the sum of the last ``size`` rows.

    The rows are moved and sorted once, and no groups are built in memory.
    """
    rows = df.select(*dict.fromkeys([key, order, value]))
    framed = add_frames(rows, [key], order, order, {
        "_before": Frame("count", F.lit(1)), f"{value}_sum": Frame("sum", F.col(value).cast("long"), rows=size), **frames},
        rows_per_segment)
    return framed.withColumn("_pos", F.col("_before") + 1).where(F.col("_pos") % slide == 0)


def window_process(df: DataFrame, keys: Sequence[str], time: Column, size: str,
                   fn: Callable[..., dict | list[dict]], schema: StructType | str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Run a caller-supplied function over all rows of each key's time window.

    ``fn(key, window_start, window_end, rows)`` is called once per window with
    the key values (a tuple), the bounds, and ``rows``: a dict of numpy arrays,
    one per selected column, holding every row of the window.  It returns one
    output row (a dict) or a list of them, matching ``schema``.

    Rows are hash-partitioned on ``(keys, window)`` and sorted within
    partitions; each Arrow batch is cut into windows by boundary positions, so
    small windows cost microseconds each.  A window split across batches is
    held back until it is complete.
    """
    win = F.window(time, size)
    cols = [c for c in (list(columns) if columns is not None else df.columns) if c not in keys]
    group = list(keys) + ["window_start"]
    framed = df.select(*keys, *cols, win.start.alias("window_start"), win.end.alias("window_end"))
    ordered = framed.repartition(*group).sortWithinPartitions(*group)
    return ordered.mapInPandas(_per_window(fn, list(keys), cols), schema)


def _per_window(fn, keys: list[str], cols: list[str]):
    group = keys + ["window_start"]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for c in group:
            v = pdf[c].to_numpy()
            change[1:] |= v[1:] != v[:-1]
        starts = np.flatnonzero(change)
        ends = np.append(starts[1:], n)
        key_arrays = [pdf[k].to_numpy() for k in keys]
        ws, we = pdf["window_start"].to_numpy(), pdf["window_end"].to_numpy()
        arrays = {c: pdf[c].to_numpy() for c in cols}
        out = []
        for i, j in zip(starts, ends):
            res = fn(tuple(a[i] for a in key_arrays), ws[i], we[i],
                     {c: a[i:j] for c, a in arrays.items()})
            if isinstance(res, dict):
                out.append(res)
            else:
                out.extend(res)
        return pd.DataFrame(out)

    def run(batches):
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = pdf.iloc[-1][group]
            tail = (pdf[group] == last.values).all(axis=1).to_numpy()
            first_tail = int(np.argmax(tail))
            pending = pdf.iloc[first_tail:]
            ready = pdf.iloc[:first_tail]
            if len(ready):
                yield apply(ready.reset_index(drop=True))
        if pending is not None and len(pending):
            yield apply(pending.reset_index(drop=True))

    return run

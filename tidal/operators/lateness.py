"""Event-time progress, late data and allowed lateness over an arrival-ordered log.

The watermark after a row is the largest event time seen so far minus a delay.
``prev_max`` (the largest event time among all earlier arrivals, over every key)
is a global running maximum.  It is computed as a segmented scan over arrival
ranges: each range is scanned in parallel and a small table of per-range maxima
supplies the carry, so no step puts the whole log in one task.

Row classes for a window ``[start, end)`` with watermark ``wm = prev_max - delay``:

* on time   -- ``wm < end`` (the window has not fired yet)
* re-firing -- ``end <= wm < end + lateness`` (the window fires again)
* late      -- ``wm >= end + lateness`` (the window is gone; side output)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidal.operators.segments import SEG, plan_segments, running, segment_of


def with_prev_max(df: DataFrame, order: str = "seq", time: str = "ts", out: str = "prev_max",
                  width: int | None = None) -> DataFrame:
    """Add the largest ``time`` among rows earlier in ``order`` (null for the first row)."""
    seg = segment_of(order, width) if width else plan_segments(df, [], order)
    return running(df, [], [order], seg, {out: ("max", F.col(time))}, inclusive=False).drop(SEG)


def window_bounds(time: str | Column, size: int, offset: int = 0) -> tuple[Column, Column]:
    """Start and end (long, same unit as ``time``) of the tumbling window holding ``time``."""
    t = F.col(time) if isinstance(time, str) else time
    start = t - F.pmod(t - F.lit(offset), F.lit(size))
    return start, start + F.lit(size)


def classify(df: DataFrame, size: int, delay: int, lateness: int = 0, order: str = "seq",
             time: str = "ts", width: int | None = None) -> DataFrame:
    """Tag every row ``on_time``, ``refire`` or ``late`` for tumbling windows of ``size``.

    Adds ``w_start``/``w_end`` (long) and ``status``.  Lateness is judged on the
    window end, not on the row's own time.
    """
    start, end = window_bounds(time, size)
    tagged = with_prev_max(df, order, time, "_prev_max", width) \
        .withColumn("w_start", start).withColumn("w_end", end)
    wm = F.col("_prev_max") - F.lit(delay)
    status = (F.when(F.col("_prev_max").isNull() | (wm < F.col("w_end")), F.lit("on_time"))
              .when(wm < F.col("w_end") + F.lit(lateness), F.lit("refire"))
              .otherwise(F.lit("late")))
    return tagged.withColumn("status", status).drop("_prev_max")


def late_window_outputs(df: DataFrame, keys: Sequence[str], size: int, delay: int,
                        lateness: int, to_ts, order: str = "seq", time: str = "ts",
                        value: str | None = "vc", width: int | None = None) -> dict[str, DataFrame]:
    """Windowed counts with a watermark, allowed lateness and a late side output.

    Returns named outputs:

    * ``windows``: one row per key and window with a kept row: the final emitted
      ``cnt`` (on-time plus re-firing rows), ``refires``, and ``vc_sum``.
    * ``firings``: every emission -- the on-time firing once the watermark passes
      the window end (or at end of input), then one per re-firing row with the
      full updated count, in arrival order.
    * ``late``: rows beyond the allowed lateness, with their window bounds.

    ``to_ts`` turns the long time unit into a timestamp column (e.g. ``millis``).
    """
    keys = list(keys)
    tagged = classify(df, size, delay, lateness, order, time, width)
    kept = tagged.where(F.col("status") != "late")
    aggs = [F.count(F.lit(1)).alias("cnt"),
            F.count(F.when(F.col("status") == "refire", 1)).alias("refires")]
    if value:
        aggs.append(F.sum(F.col(value).cast("long")).alias(f"{value}_sum"))
    windows = kept.groupBy(*keys, "w_start", "w_end").agg(*aggs).select(
        *keys, to_ts(F.col("w_start")).alias("window_start"),
        to_ts(F.col("w_end")).alias("window_end"),
        *[a for a in ["cnt", "refires", f"{value}_sum" if value else None] if a])

    # Each window is small (one key, one window span), so a window per group is cheap.
    per_window = Window.partitionBy(*keys, "w_start").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    refire_rows = kept.withColumn("cnt", F.count(F.lit(1)).over(per_window)) \
        .where(F.col("status") == "refire") \
        .select(*keys, "w_start", "w_end", F.col(order).alias("fired_by"), "cnt")
    on_time = kept.where(F.col("status") == "on_time").groupBy(*keys, "w_start", "w_end").agg(
        F.count(F.lit(1)).alias("cnt")).withColumn("fired_by", F.lit(None).cast("long"))
    firings = on_time.unionByName(refire_rows).select(
        *keys, to_ts(F.col("w_start")).alias("window_start"),
        to_ts(F.col("w_end")).alias("window_end"), "fired_by", "cnt")

    late = tagged.where(F.col("status") == "late").withColumn(
        "window_start", to_ts(F.col("w_start"))).withColumn(
        "window_end", to_ts(F.col("w_end"))).drop("w_start", "w_end", "status")
    return {"windows": windows, "firings": firings, "late": late}


def drop_late_windows(df: DataFrame, keys: Sequence[str], size: int, delay: int, to_ts,
                      order: str = "seq", time: str = "ts", value: str = "vc",
                      width: int | None = None) -> DataFrame:
    """Window counts that drop every row whose window closed before it arrived.

    A row of window end ``e`` is dropped when ``prev_max - delay >= e``; a delay
    of 0 is the monotonic strategy.
    """
    out = late_window_outputs(df, keys, size, delay, 0, to_ts, order, time, value, width)
    return out["windows"].drop("refires")


def watermark_progress(df: DataFrame, delay: int, order: str = "seq", time: str = "ts",
                       width: int | None = None) -> DataFrame:
    """Per row in arrival order: ``max_ts`` so far, the watermark ``max_ts - delay - 1``,
    and ``late`` when the row's time is at or below the previous row's watermark."""
    res = with_prev_max(df, order, time, "_prev_max", width)
    max_ts = F.greatest(F.col("_prev_max"), F.col(time))
    prev_wm = F.col("_prev_max") - F.lit(delay + 1)
    return res.select(order, time, max_ts.alias("max_ts"),
                      (max_ts - F.lit(delay + 1)).alias("watermark"),
                      F.coalesce(F.col(time) <= prev_wm, F.lit(False)).alias("late"))


def drop_late_events(df: DataFrame, delay: int, order: str = "seq", time: str = "event_time",
                     width: int | None = None) -> DataFrame:
    """Rows that a watermark of ``delay`` keeps: drop a row whose time is more than
    ``delay`` before the largest time of all earlier arrivals."""
    res = with_prev_max(df, order, time, "_prev_max", width)
    return res.where(F.col("_prev_max").isNull()
                     | (F.col(time) >= F.col("_prev_max") - F.lit(delay))).drop("_prev_max")

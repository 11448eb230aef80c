"""Per-key state with event-time timers on streams, exact whatever the micro-batches hold.

Two queries work hand in hand.  The first (:func:`start_clocked`) walks the events in arrival
order and notes on each row the watermark at its arrival: the largest event time of all
earlier rows, less the allowed disorder.  Rows that come too late go to an output of their
own.  The second (:func:`start_timed`) hands every key's rows to a :class:`TimedProcess` with
that watermark, so timers fire between the same two rows however the input was cut.  Keys
that send nothing more get their timers from Spark, as the stream's own watermark moves on.

Both keep their progress below a work folder and go on from there after a stop.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from tidal.operators.lateness import with_prev_max
from tidal.streaming.sinks import BATCH, publish_batch, published, start_batches, write_batch

# The watermark at a row's arrival; null before the first row.
CLOCK = "clock"
# Event time of the row that ends an input, in milliseconds: far beyond any event.
END = 100_000_000_000_000


class TimedProcess:
    """State, rows and timers of one key.  Times are in milliseconds.

    ``start()`` gives a new key's state, made of what JSON can hold.  ``advance(state, clock)``
    is told how far the watermark is before each row, and when a timer is due; ``add(state, row)``
    takes a row (a tuple in column order).  Both return the rows they emit.  ``next_timer(state)``
    says when to call ``advance`` again even if the key sends nothing; without a timer the key's
    state is forgotten.
    """

    def start(self) -> dict:
        raise NotImplementedError

    def advance(self, state: dict, clock: int) -> list[tuple]:
        raise NotImplementedError

    def add(self, state: dict, row: tuple) -> list[tuple]:
        raise NotImplementedError

    def next_timer(self, state: dict) -> int | None:
        return None


class _Keyed(StatefulProcessor):
    """Runs a :class:`TimedProcess` on Spark's state store."""

    def __init__(self, process: TimedProcess, columns: list[str], order: str, out: list[str]) -> None:
        self.process, self.columns, self.order, self.out = process, columns, order, out

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "state string, timer long")

    def load(self) -> tuple[dict, int | None]:
        if not self.state.exists():
            return self.process.start(), None
        text, timer = self.state.get()
        return json.loads(text), timer

    def store(self, state: dict, timer: int | None) -> None:
        """Keep the state and its next timer; a key without a timer has nothing to wait for."""
        due = self.process.next_timer(state)
        if timer is not None and timer != due:
            self.handle.deleteTimer(timer)
        if due is None:
            self.state.clear()
            return
        if due != timer:
            self.handle.registerTimer(due)
        self.state.update((json.dumps(state), due))

    def frame(self, key: tuple, found: list[tuple]) -> Iterator[pd.DataFrame]:
        if found:
            yield pd.DataFrame([(*key, *row) for row in found], columns=self.out)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state, timer = self.load()
        found = []
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order)
        clocks = batch[CLOCK].astype(object).where(batch[CLOCK].notna(), None)
        for clock, row in zip(clocks, zip(*(batch[name].tolist() for name in self.columns))):
            if clock is not None:
                found += self.process.advance(state, int(clock))
            found += self.process.add(state, row)
        self.store(state, timer)
        yield from self.frame(key, found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, timer = self.load()
        found = self.process.advance(state, timerValues.getCurrentWatermarkInMs())
        self.store(state, None if timer == expiredTimerInfo.getExpiryTimeInMs() else timer)
        yield from self.frame(key, found)

    def close(self) -> None:
        pass


def start_clocked(events: DataFrame, work: str, time: Column, delay: int, is_late: Callable[[Column, Column], Column],
                  order: str = "seq", interval: str | None = None) -> StreamingQuery:
    """Note each row's ``time`` (milliseconds) and the watermark at its arrival, and set late rows apart.

    The watermark trails the largest time of all earlier rows, of any key, by ``delay``
    milliseconds.  ``is_late(time, watermark)`` is the rule.  Arrivals must grow in ``order``
    from one micro-batch to the next.  Rows land below ``work`` in ``kept`` and ``late``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = None
        if batch_id:
            before = spark.read.parquet(f"{work}/progress/_batch={batch_id - 1}").first()["latest"]
        timed = with_prev_max(batch.withColumn("time", time), order, "time", "_before")
        latest = F.greatest(F.col("_before"), F.lit(before).cast("long"))
        clocked = timed.withColumn(CLOCK, latest - delay).drop("_before").persist()
        try:
            late = F.coalesce(is_late(F.col("time"), F.col(CLOCK)), F.lit(False))
            write_batch(clocked.where(late), batch_id, f"{work}/late")
            publish_batch(clocked.where(~late), batch_id, f"{work}/kept")
            write_batch(clocked.agg(F.greatest(F.max("time"), F.lit(before).cast("long")).alias("latest")), batch_id,
                        f"{work}/progress")
        finally:
            clocked.unpersist()

    return start_batches(events, f"{work}/clock-checkpoint", step, interval)


def kept_events(spark: SparkSession, work: str) -> DataFrame:
    """The events that :func:`start_clocked` kept so far, as a table."""
    return spark.read.parquet(f"{work}/kept").where(F.col("time") < END).drop("batch", "time", CLOCK)


def late_events(spark: SparkSession, work: str) -> DataFrame:
    """The events that :func:`start_clocked` set apart as too late."""
    # Without late events the folder holds no file to take the schema from.
    schema = spark.read.parquet(f"{work}/kept").drop("batch").schema.add(BATCH, "long")
    return spark.read.schema(schema).parquet(f"{work}/late").drop(BATCH, "time", CLOCK)


def end_input(spark: SparkSession, work: str) -> None:
    """Tell the second query that no more rows will come, which fires all timers."""
    kept = spark.read.parquet(f"{work}/kept")
    last = spark.range(1).select(*[F.lit(END if f.name == "time" else None).cast(f.dataType).alias(f.name) for f in kept.schema
                                   if f.name != "batch"])
    publish_batch(last, END, f"{work}/kept")


def clocked_rows(spark: SparkSession, work: str, delay: int, files: int | None = None) -> DataFrame:
    """The rows that :func:`start_clocked` keeps, as a stream whose watermark follows theirs."""
    timed = published(spark, f"{work}/kept", files).withColumn("event_time", F.timestamp_millis("time")).withWatermark(
        "event_time", f"{delay} milliseconds")
    return timed.where(F.col("event_time") < F.timestamp_millis(F.lit(END)))


def timed_process(rows: DataFrame, keys: list[str], columns: list[str], process: TimedProcess, schema: str,
                  order: str = "seq") -> DataFrame:
    """The rows that ``process`` emits for each key of :func:`clocked_rows`: the keys, then ``schema``'s columns."""
    names = StructType.fromDDL(schema).names
    taken = rows.select(*dict.fromkeys([*keys, order, *columns, CLOCK]))
    return taken.groupBy(*keys).transformWithStateInPandas(
        _Keyed(process, columns, order, names), schema, "Append", "EventTime")

"""Streaming jobs.  Each builder takes a streaming DataFrame and folders for the
checkpoint and the output, starts the query, and returns it; the bounded
``availableNow`` trigger processes everything present and stops, and a
processing-time trigger keeps running.  The same transforms serve batch runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidal.functions.codecs import decode_readings
from tidal.functions.text import split_keep_inner
from tidal.operators.windows import floor_millis
from tidal.streaming.sinks import write_batch


def _trigger(writer, interval: str | None):
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


# --- update-mode aggregations into a replay-safe changelog ---------------------------


def start_changelog(aggregated: DataFrame, checkpoint: str, out: str,
                    interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode; every batch's changed rows are
    written to ``out`` under their batch id.  The final value of a key is its
    row from the latest batch (see :func:`tidal.streaming.sinks.latest_per_key`)."""
    writer = aggregated.writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, interval).start()


def word_count_stream(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running word counts over a stream of lines (same tokens as the batch job)."""
    return lines.select(F.explode(split_keep_inner(line, " ")).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_sensor_totals(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of event time: reading count and level total.
    One transform for both the batch backfill and the live stream."""
    return readings.groupBy("id", floor_millis("ts", 3_600_000).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def minute_counts(valid: DataFrame) -> DataFrame:
    """Valid readings per sensor and UTC minute of event time."""
    return valid.groupBy("id", floor_millis("ts", 60_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))


# --- topic frames -----------------------------------------------------------------------


def start_topic_ingest(frames: DataFrame, checkpoint: str, valid_out: str, quarantine_out: str,
                       interval: str | None = None) -> StreamingQuery:
    """Decode frames; land valid readings and quarantine invalid frames with a reason.

    Both outputs of a micro-batch are written under its batch id, so a batch
    replayed after a failure overwrites its own output: no frame is lost or
    written twice, and a restart resumes from the checkpointed source offsets.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_readings(batch).persist()
        try:
            write_batch(decoded.where(F.col("reject").isNull()).select(
                "partition", "offset", "id", "ts", "vc",
                F.timestamp_millis("ts").alias("event_time"), "broker_ts"), batch_id, valid_out)
            write_batch(decoded.where(F.col("reject").isNotNull()).select(
                "partition", "offset", "value", "reject"), batch_id, quarantine_out)
        finally:
            decoded.unpersist()

    writer = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return _trigger(writer, interval).start()


def start_filtered_copy(frames: DataFrame, sensor: str, checkpoint: str, publish: Callable,
                        interval: str | None = None) -> StreamingQuery:
    """Copy one sensor's valid readings to another topic as JSON values.

    ``publish(batch, batch_id)`` receives the selected rows with a ``value``
    column (for example :func:`tidal.sinks.topic.kafka_batch_publisher`)."""
    selected = decode_readings(frames).where(F.col("reject").isNull() & (F.col("id") == sensor)) \
        .select("partition", "offset", "id", "ts", "vc",
                F.to_json(F.struct("id", "ts", "vc")).alias("value"))
    writer = selected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, interval).start()


# --- running aggregates whose final changelog value equals the batch result ----------


def sensor_totals_stream(readings: DataFrame) -> DataFrame:
    """Per-sensor level total and row count, updated per micro-batch."""
    return readings.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"),
                                      F.count(F.lit(1)).alias("readings"))


def page_views_stream(behavior: DataFrame) -> DataFrame:
    """Running page-view count (a single global group)."""
    return behavior.where(F.col("behavior") == "pv").groupBy().agg(F.count(F.lit(1)).alias("pv"))


def visitors_stream(behavior: DataFrame) -> DataFrame:
    """One changelog row per visitor; the running visitor count is the number of
    distinct keys landed so far (state: one row per visitor, as exactness needs)."""
    return behavior.where(F.col("behavior") == "pv").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"))


def first_arrivals_stream(readings: DataFrame, keys: tuple[str, ...] = ("id", "ts", "vc"),
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """The first arrival (smallest ``seq``) per distinct ``keys`` value.

    The state holds one row per distinct value -- the least that exact
    deduplication needs.  Later arrivals have larger ``seq``, so a value's row
    is emitted once, in the micro-batch where it first appears.
    """
    first = F.min(F.struct(F.col("seq").alias("seq"), *[F.col(c).alias(c) for c in carry]))
    return readings.groupBy(*keys).agg(first.alias("_f")).select(
        F.col("_f.seq").alias("seq"), *keys, *[F.col(f"_f.{c}").alias(c) for c in carry])


# --- control-table lookups that follow the control table's changes ------------------------


def start_control_tagging(data: DataFrame, read_control: Callable[[], DataFrame], tag,
                          checkpoint: str, out: str, interval: str | None = None) -> StreamingQuery:
    """Tag each micro-batch against the control table as it is now.

    ``read_control()`` is called for every micro-batch, so control rows added
    while the stream runs take effect without a restart; ``tag(batch, control)``
    returns the tagged rows (e.g. an as-of join).
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(tag(batch, read_control()), batch_id, out)

    writer = data.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return _trigger(writer, interval).start()


# --- Spark's own watermark ------------------------------------------------------------------


def windowed_with_watermark(events: DataFrame, keys: list[str], time: str, size: str,
                            delay: str, aggs: list[Column], slide: str | None = None) -> DataFrame:
    """Event-time windows on a stream with Spark's watermark.

    The watermark trails the largest event time by ``delay`` and advances once
    per micro-batch; in append mode each window is emitted once, after the
    watermark passes its end, and its state is then dropped.  Rows older than
    the watermark are discarded by Spark.  For lateness judged row by row
    (independent of batch boundaries) see :mod:`tidal.streaming.timed`.
    """
    win = F.window(time, size, slide or size)
    out = events.withWatermark(time, delay).groupBy(*keys, win.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "_w")]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *rest)


# --- keyed processes on a stream --------------------------------------------------------------


def keyed_process_stream(events: DataFrame, keys: list[str], order: list[str], processor,
                         schema: str) -> DataFrame:
    """Run a :class:`tidal.operators.keyed.KeyedProcessor` on a stream.

    Each micro-batch hands every key's new rows (sorted by ``order``) to the
    processor together with the key's state from earlier batches, kept in
    Spark's state store as JSON; emitted rows are appended.  Arrivals must grow
    in ``order`` across micro-batches.  Timers still pending when the input
    stops stay pending (a stream has no end of input).
    """
    import json

    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    def step(key, frames, group_state):
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        if group_state.exists:
            state = json.loads(group_state.get[0])
        else:
            state = processor.start(key)
        out = processor.process(key, rows, state)
        # Nested values may be NumPy's, which JSON does not know.
        group_state.update((json.dumps(state, default=lambda value: value.item()),))
        if out is not None and len(out):
            yield out

    return events.groupBy(*keys).applyInPandasWithState(
        step, schema, "state string", "append", GroupStateTimeout.NoTimeout)


# --- stream-to-stream reconciliation -----------------------------------------------------------


def reconcile_stream(orders: DataFrame, receipts: DataFrame,
                     bound_seconds: int | None = None) -> DataFrame:
    """Pays joined to receipts on transaction id as both logs stream in.

    Spark's symmetric hash join emits each pair once, as soon as both sides
    have arrived; with unique transaction ids this is the reconciliation.
    Without ``bound_seconds`` both sides are kept in state for ever; with it, a
    receipt must lie within the bound of its pay and watermarks of the same
    size let Spark drop older state.
    """
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                        & (F.col("tx_id") != "")).select(
        "order_id", F.col("tx_id").alias("p_tx"), F.col("seq").alias("pay_seq"),
        F.timestamp_seconds("event_time").alias("pay_time"))
    recs = receipts.where(F.col("tx_id").isNotNull()).select(
        F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
        F.timestamp_seconds("event_time").alias("receipt_time"), "pay_channel")
    cond = F.col("p_tx") == F.col("r_tx")
    if bound_seconds is not None:
        bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
        pays = pays.withWatermark("pay_time", f"{int(bound_seconds)} seconds")
        recs = recs.withWatermark("receipt_time", f"{int(bound_seconds)} seconds")
        cond = cond & (F.col("receipt_time") >= F.col("pay_time") - bound) \
            & (F.col("receipt_time") <= F.col("pay_time") + bound)
    return pays.join(recs, cond).select(
        "order_id", F.col("p_tx").alias("tx_id"), "pay_seq", "receipt_seq", "pay_time",
        "receipt_time", "pay_channel")

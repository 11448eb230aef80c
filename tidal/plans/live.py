"""Jobs whose results leave the stream while it runs, and which go on after a stop.

Each job takes a ``work`` folder.  Called again with the same one, it reads only what is new
and adds to what it found before.  ``files`` limits how many input files make a micro-batch.
With ``ended`` the input counts as complete, and whatever still waits for time to pass comes out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.session import run_dir
from tidal.sources.tables import stream_table
from tidal.streaming import timed
from tidal.streaming.logins import FailBursts, Lockouts
from tidal.streaming.sinks import read_batches, run_until_done, start_batches, write_batch
from tidal.streaming.windows import Firings

READING_DELAY = 5_000
LOGIN_DELAY = 3_000


def found_in_time(spark: SparkSession, events: DataFrame, work: str, time: Column, delay: int,
                  is_late: Callable[[Column, Column], Column], find: Callable[[DataFrame], DataFrame],
                  files: int | None = None, ended: bool = True) -> DataFrame:
    """What ``find`` makes of the ``events`` that are not late, landed below ``work`` as it comes out.

    Late events are kept apart (see :func:`tidal.streaming.timed.late_events`).
    """
    run_until_done(lambda: timed.start_clocked(events, work, time, delay, is_late))
    if ended:
        timed.end_input(spark, work)
    found = find(timed.clocked_rows(spark, work, delay, files))
    run_until_done(lambda: start_batches(found, f"{work}/checkpoint",
                                         lambda batch, batch_id: write_batch(batch, batch_id, f"{work}/found")))
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in found.schema)
    return read_batches(spark, f"{work}/found", ddl).drop("_batch")


def logins_in_time(spark: SparkSession, base: str, work: str, files: int | None, ended: bool, process: timed.TimedProcess,
                   schema: str) -> DataFrame:
    """Run ``process`` over each user's logins, without those over 3 seconds behind any earlier one."""
    return found_in_time(
        spark, stream_table(spark, base, "login_log", files), work, F.col("event_time") * 1000, LOGIN_DELAY,
        lambda time, clock: time < clock,
        lambda rows: timed.timed_process(rows, ["user_id"], ["time", "seq", "event_type"], process, schema), files, ended)


def account_lockouts(spark: SparkSession, base: str, work: str | None = None, files: int | None = None,
                     ended: bool = True) -> DataFrame:
    """Accounts locked for 15 minutes after three failures in a row within one, with the attempts blocked."""
    found = logins_in_time(spark, base, work or run_dir(spark, "lockouts"), files, ended, Lockouts(),
                           "user_id long, locked_seq long, locked long, unlocked long, blocked long")
    return found.select("user_id", "locked_seq", F.timestamp_millis("locked").alias("locked_time"),
                        F.timestamp_millis("unlocked").alias("unlock_time"), "blocked")


def login_fail_bursts(spark: SparkSession, base: str, work: str | None = None, files: int | None = None,
                      ended: bool = True) -> DataFrame:
    """Runs of failed logins of one user within two seconds, reported as they happen."""
    found = logins_in_time(spark, base, work or run_dir(spark, "bursts"), files, ended, FailBursts(),
                           "user_id long, first_seq long, last_seq long, fails int, first long, last long")
    return found.select("user_id", "first_seq", "last_seq", "fails", F.timestamp_millis("first").alias("first_time"),
                        F.timestamp_millis("last").alias("last_time"))


def window_firings(spark: SparkSession, base: str, work: str | None = None, files: int | None = None, ended: bool = True,
                   size: int = 5_000, lateness: int = 3_000) -> DataFrame:
    """Every count that a sensor's 5-second windows give: the first one, and each correction as it arrives."""
    end = lambda time: time - F.pmod(time, F.lit(size)) + size
    schema = "id string, start long, firing int, late_seq long, cnt long"
    found = found_in_time(
        spark, stream_table(spark, base, "sensor_readings", files), work or run_dir(spark, "firings"), F.col("ts"),
        READING_DELAY, lambda time, clock: clock >= end(time) + lateness,
        lambda rows: timed.timed_process(rows, ["id"], ["time", "seq"], Firings(size, lateness), schema), files, ended)
    return found.select("id", F.timestamp_millis("start").alias("window_start"),
                        F.timestamp_millis(F.col("start") + size).alias("window_end"), "firing", "late_seq", "cnt")


def clean_minute_stats(spark: SparkSession, base: str, work: str | None = None, files: int | None = None,
                       ended: bool = True) -> DataFrame:
    """Level statistics per sensor and minute, without re-delivered readings.

    Equal readings are first counted per minute, which leaves one row of each once the minute is
    over; then these are summed up.  Spark forgets both as the watermark closes the minute.
    """
    def find(rows: DataFrame) -> DataFrame:
        minute = F.window("event_time", "1 minute").alias("minute")
        different = rows.groupBy("id", minute, "ts", "vc").agg(F.count("*").alias("times"))
        return different.groupBy("id", "minute").agg(
            F.count("*").alias("cnt"), F.sum(F.col("times") - 1).alias("redelivered"), F.min("vc").alias("min_vc"),
            F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc")).select(
            "id", F.col("minute.start").alias("window_start"), F.col("minute.end").alias("window_end"), "cnt", "redelivered",
            "min_vc", "max_vc", "avg_vc")

    return found_in_time(
        spark, stream_table(spark, base, "sensor_readings", files), work or run_dir(spark, "minutes"), F.col("ts"),
        READING_DELAY, lambda time, clock: clock >= time - F.pmod(time, F.lit(60_000)) + 60_000, find, files, ended)


def first_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The minute statistics without the number of re-deliveries."""
    return clean_minute_stats(spark, base).drop("redelivered")


def dropped_readings(spark: SparkSession, work: str) -> int:
    """How many different readings came too late for the minute statistics below ``work``.

    Late copies of readings that did count are not among them.
    """
    same = ["id", "ts", "vc"]
    return timed.late_events(spark, work).select(same).subtract(timed.kept_events(spark, work).select(same)).count()


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------

CLOCKED_SQL = """
WITH r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
           FROM sensor_readings)"""

WINDOW_FIRINGS_SQL = CLOCKED_SQL + """,
c AS (SELECT id, seq, ts - ts % 5000 AS start, wm >= ts - ts % 5000 + 5000 AS late
      FROM r WHERE wm IS NULL OR wm < ts - ts % 5000 + 8000),
f AS (SELECT id, start, NULL::BIGINT AS late_seq, count(*) AS cnt FROM c WHERE late IS NOT TRUE GROUP BY id, start
      UNION ALL
      SELECT id, start, seq, cnt FROM (
        SELECT *, count(*) OVER (PARTITION BY id, start ORDER BY seq) AS cnt FROM c) WHERE late)
SELECT id, epoch_ms(start) AS window_start, epoch_ms(start + 5000) AS window_end,
       CAST(row_number() OVER (PARTITION BY id, start ORDER BY late_seq NULLS FIRST) AS INTEGER) AS firing, late_seq, cnt
FROM f"""

MINUTE_STATS_SQL = CLOCKED_SQL + """,
k AS (SELECT *, ts - ts % 60000 AS start, row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS nth
      FROM r WHERE wm IS NULL OR wm < ts - ts % 60000 + 60000)
SELECT id, epoch_ms(start) AS window_start, epoch_ms(start + 60000) AS window_end, count(*) FILTER (nth = 1) AS cnt,
       count(*) FILTER (nth > 1) AS redelivered, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) FILTER (nth = 1) AS avg_vc
FROM k GROUP BY id, start"""

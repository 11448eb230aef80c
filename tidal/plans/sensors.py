"""Jobs over typed water-level readings (``sensor_readings``).

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; nothing is collected.  Readings arrive in ``seq`` order, carry an
event time ``ts`` (epoch ms) and an arrival clock ``ingest_ts``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidal.operators import keyed, lateness, rising, rolling, windows
from tidal.operators.frames import Frame, add_frames
from tidal.operators.joins import asof_control, branch_of
from tidal.operators.segments import plan_segments, running
from tidal.sources.tables import read_table

DELAY_MS = 5_000
LATENESS_MS = 3_000
WINDOW_MS = 5_000


def readings(spark: SparkSession, base: str) -> DataFrame:
    """The sensor readings with their declared schema."""
    return read_table(spark, base, "sensor_readings")


# --- running aggregates in arrival order ------------------------------------


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running 64-bit level total per sensor, one row per reading."""
    return rolling.rolling_sum(readings(spark, base)).select("seq", "id", "vc", "running_sum")


def running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Running mean level per sensor, one row per reading."""
    return rolling.rolling_avg(readings(spark, base)).select("seq", "id", "running_avg")


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum level; ``first_ts`` stays as on the sensor's first reading."""
    return rolling.rolling_max(readings(spark, base)).select("seq", "id", "max_vc", "first_ts")


def running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """The whole reading holding the running maximum, earliest on ties."""
    return rolling.rolling_max_by(readings(spark, base)).select(
        "seq", "id", "max_seq", "max_ts", "max_vc")


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Running fold per sensor: first timestamp, largest level."""
    return rolling.rolling_reduce(readings(spark, base)).select("seq", "id", "acc_ts", "acc_vc")


def running_top3(spark: SparkSession, base: str) -> DataFrame:
    """The sensor's three highest levels so far, for every reading."""
    return rolling.running_top_n(readings(spark, base), 3)


def running_min(spark: SparkSession, base: str) -> DataFrame:
    """The sensor's lowest level so far, with its first reading and those that hold the minimum."""
    return rolling.rolling_min(readings(spark, base))


def sensor_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total level and reading count per sensor."""
    return rolling.group_totals(readings(spark, base))


def total_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Retract/add changelog of the per-sensor running total."""
    return rolling.retract_changelog(readings(spark, base))


# --- OVER windows in event-time order ----------------------------------------


def _ts_segment(df: DataFrame):
    return None, plan_segments(df, ["id"], "ts")


def cumulative_sum_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Sum of levels up to each reading's event time; equal times share a value."""
    df = readings(spark, base)
    _, seg = _ts_segment(df)
    return running(df, ["id"], ["ts"], seg, {"cum_sum": ("sum", F.col("vc").cast("long"))},
                   peers=True).select("seq", "id", "ts", "cum_sum")


def named_window_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """``cum_sum`` and ``cum_cnt`` over one shared window: per sensor, event-time
    order, from the start through the current time (peers included).  Both
    aggregates are evaluated over the same window specification."""
    df = readings(spark, base)
    _, seg = _ts_segment(df)
    return running(df, ["id"], ["ts"], seg, {
        "cum_sum": ("sum", F.col("vc").cast("long")),
        "cum_cnt": ("count", F.lit(1)),
    }, peers=True).select("seq", "id", "ts", "cum_sum", "cum_cnt")


def rows_frame_sum(spark: SparkSession, base: str, rows_before: int = 2) -> DataFrame:
    """Sum over each reading and the ``rows_before`` readings before it in ``(ts, seq)`` order."""
    return add_frames(readings(spark, base), ["id"], "ts", "seq", {
        "rows_sum": Frame("sum", F.col("vc").cast("long"), rows=rows_before + 1)}).select("seq", "id", "ts", "rows_sum")


def time_range_sum(spark: SparkSession, base: str, span_ms: int = 2_000) -> DataFrame:
    """Sum of levels with event time in ``[t - span, t]`` per reading."""
    return add_frames(readings(spark, base), ["id"], "ts", "seq", {
        "range_sum": Frame("sum", F.col("vc").cast("long"), span=span_ms)}).select("seq", "id", "ts", "range_sum")


# --- count windows -------------------------------------------------------------


def count_window_pairs(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Level totals of every full group of ``n`` consecutive readings per sensor."""
    return windows.count_tumbling(readings(spark, base), n).select(
        "id", "group_no", "first_seq", "last_seq", "vc_sum")


def count_sliding_totals(spark: SparkSession, base: str, size: int = 5, slide: int = 2) -> DataFrame:
    """On every second reading, the total of the last five readings or fewer."""
    return windows.count_sliding(readings(spark, base), size, slide).select(
        "id", "at_seq", "rows", "vc_sum")


# --- time windows ----------------------------------------------------------------


def _count_sum():
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]


def tumbling_sum(spark: SparkSession, base: str) -> DataFrame:
    """Reading count and level total per sensor in 5-second event-time windows."""
    return windows.time_windows(readings(spark, base), ["id"], windows.millis("ts"),
                                "5 seconds", aggs=_count_sum())


def tumbling_offset_count(spark: SparkSession, base: str) -> DataFrame:
    """Reading counts per sensor in 6-second windows shifted by 3 seconds."""
    return windows.time_windows(readings(spark, base), ["id"], windows.millis("ts"),
                                "6 seconds", "6 seconds", "3 seconds",
                                aggs=[F.count(F.lit(1)).alias("cnt")])


def sliding_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level totals per sensor in 4-second windows sliding every 2 seconds."""
    return windows.time_windows(readings(spark, base), ["id"], windows.millis("ts"),
                                "4 seconds", "2 seconds", aggs=_count_sum())


def event_sessions(spark: SparkSession, base: str, gap_ms: int = 3_000) -> DataFrame:
    """Per-sensor event-time sessions: a gap over ``gap_ms`` starts a new one."""
    s = windows.gap_sessions(readings(spark, base), ["id"], "ts", gap_ms, aggs=_count_sum())
    return s.select("id", windows.millis("session_start").alias("session_start"),
                    windows.millis("session_end").alias("session_end"), "cnt", "vc_sum")


def dynamic_gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-time sessions where each reading spans ``vc`` seconds."""
    df = readings(spark, base).where(F.col("vc") > 0)
    spans = df.withColumn("_s", windows.micros_of("ingest_ts")) \
        .withColumn("_e", F.col("_s") + F.col("vc").cast("long") * 1_000_000)
    s = windows.merge_intervals(spans, ["id"], "_s", "_e", aggs=[F.count(F.lit(1)).alias("cnt")],
                                tie=["seq"])
    return s.select("id", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), "cnt")


def arrival_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Counts by arrival clock: 10 s tumbling, 6 s every 3 s sliding, 5 s-gap sessions."""
    df = readings(spark, base)
    cnt = [F.count(F.lit(1)).alias("cnt")]
    tumbling = windows.time_windows(df, ["id"], F.col("ingest_ts"), "10 seconds", aggs=cnt) \
        .withColumn("kind", F.lit("tumbling"))
    sliding = windows.time_windows(df, ["id"], F.col("ingest_ts"), "6 seconds", "3 seconds",
                                   aggs=cnt).withColumn("kind", F.lit("sliding"))
    sess = windows.gap_sessions(df.withColumn("_t", windows.micros_of("ingest_ts")), ["id"], "_t",
                                5_000_000, aggs=cnt, tie=["seq"])
    sess = sess.select("id", F.timestamp_micros("session_start").alias("window_start"),
                       F.timestamp_micros("session_end").alias("window_end"), "cnt") \
        .withColumn("kind", F.lit("session"))
    cols = ["kind", "id", "window_start", "window_end", "cnt"]
    return tumbling.select(cols).unionByName(sliding.select(cols)).unionByName(sess.select(cols))


def arrival_window_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor level total in 5 s arrival-time windows (incremental sum)."""
    return windows.time_windows(readings(spark, base), ["id"], F.col("ingest_ts"), "5 seconds",
                                aggs=[F.sum(F.col("vc").cast("long")).alias("vc_sum")])


def arrival_window_mean(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor mean level in 6 s arrival windows offset by 3 s, from a
    (sum, count) accumulator whose parts Spark merges across partitions."""
    acc = [F.count("vc").alias("n"), F.sum(F.col("vc").cast("long")).alias("_sum")]
    out = windows.time_windows(readings(spark, base), ["id"], F.col("ingest_ts"), "6 seconds",
                               "6 seconds", "3 seconds", aggs=acc)
    return out.withColumn("avg_vc", F.when(F.col("n") > 0, F.col("_sum") / F.col("n"))).drop("_sum")


def window_summary(key: tuple, window_start, window_end, rows: dict) -> dict:
    """Demonstration per-window function: count, level total and sorted seqs."""
    vc = rows["vc"]
    present = vc[~pd.isna(vc)]
    return {
        "id": key[0],
        "window_start": window_start,
        "window_end": window_end,
        "cnt": len(rows["seq"]),
        "vc_total": int(present.sum()) if len(present) else None,
        "seqs": sorted(int(s) for s in rows["seq"]),
    }


WINDOW_SUMMARY_SCHEMA = ("id string, window_start timestamp, window_end timestamp, cnt long, "
                         "vc_total long, seqs array<long>")


def arrival_window_process(spark: SparkSession, base: str, fn=window_summary,
                           schema: str = WINDOW_SUMMARY_SCHEMA) -> DataFrame:
    """A caller-supplied function over every 6-second arrival-time window of a sensor."""
    return windows.window_process(readings(spark, base), ["id"], F.col("ingest_ts"), "6 seconds",
                                  fn, schema, columns=["id", "seq", "vc"])


# --- watermarks and late data ------------------------------------------------------


def watermark_windows(spark: SparkSession, base: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """5-second window counts dropping rows whose window had closed on arrival."""
    return lateness.drop_late_windows(readings(spark, base), ["id"], WINDOW_MS, delay_ms,
                                      windows.millis)


def watermark_trace(spark: SparkSession, base: str, delay_ms: int = 3_000) -> DataFrame:
    """For every reading: largest event time so far, watermark and lateness."""
    return lateness.watermark_progress(readings(spark, base), delay_ms)


def late_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Windows with allowed lateness: final counts, every firing, and late rows."""
    return lateness.late_window_outputs(readings(spark, base), ["id"], WINDOW_MS, DELAY_MS,
                                        LATENESS_MS, windows.millis)


def refiring_windows(spark: SparkSession, base: str) -> DataFrame:
    """Final window counts including re-firing rows, with the number of re-firings."""
    return late_outputs(spark, base)["windows"].select(
        "id", "window_start", "window_end", "cnt", "refires")


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose window was already discarded (the late side output)."""
    return late_outputs(spark, base)["late"].select(
        "seq", "id", "ts", "vc", "window_start", "window_end")


def late_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final kept-row counts per sensor and 5-second window."""
    return late_outputs(spark, base)["windows"].select("id", "window_start", "window_end", "cnt")


def clean_minute_stats(spark: SparkSession, base: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """One-minute level statistics per sensor after dropping re-deliveries and
    rows too late for the watermark (judged against every earlier arrival)."""
    df = lateness.with_prev_max(readings(spark, base), "seq", "ts", "prev_max")
    first = Window.partitionBy("id", "ts", "vc").orderBy("seq")
    start, end = lateness.window_bounds("ts", 60_000)
    kept = df.withColumn("_nth", F.row_number().over(first)) \
        .withColumn("w_start", start).withColumn("w_end", end) \
        .where((F.col("_nth") == 1) & (F.col("prev_max").isNull()
                                       | (F.col("prev_max") - delay_ms < F.col("w_end"))))
    return kept.groupBy("id", "w_start", "w_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc")
    ).select("id", windows.millis("w_start").alias("window_start"),
             windows.millis("w_end").alias("window_end"), "cnt", "min_vc", "max_vc", "avg_vc")


# --- keyed state and timers ----------------------------------------------------------


def level_jumps(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Alerts where a sensor's consecutive levels differ by more than ``limit``."""
    return keyed.jump_alerts(readings(spark, base), limit)


def first_seen_replay(spark: SparkSession, base: str) -> DataFrame:
    """For every reading, the first reading with the same sensor and level."""
    return keyed.first_seen(readings(spark, base), mode="replay").select(
        "seq", "id", "vc", "first_seq", "first_ts")


def first_seen_drop(spark: SparkSession, base: str) -> DataFrame:
    """Only the first reading of each sensor and level."""
    return keyed.first_seen(readings(spark, base), mode="drop").select("seq", "id", "ts", "vc")


def redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The first arrival of each distinct reading."""
    return keyed.drop_redeliveries(readings(spark, base))


def reading_timers(spark: SparkSession, base: str, delay_ms: int = 5_000) -> DataFrame:
    """Readings passed through plus one timer per sensor and instant ts + 5 s."""
    return keyed.event_time_timers(readings(spark, base), delay_ms)


def heartbeat_rows(spark: SparkSession, base: str, period_s: int = 60) -> DataFrame:
    """Per-sensor heartbeats every ``period_s`` from the first reading to the data's end."""
    return keyed.heartbeats(readings(spark, base), period_s)


def rising_outputs(spark: SparkSession, base: str, table: str = "sensor_readings", delay_s: int = 5) -> dict[str, DataFrame]:
    """Rising-level alerts of a readings table, as the named output ``alert``."""
    out = rising.rising_alerts(read_table(spark, base, table), delay_s * 1_000_000)
    return keyed.split_outputs(out, ["alert"])


def rising_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 seconds of arrival time."""
    return rising_outputs(spark, base)["alert"]


def hot_sensor_rising_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The same alerts for a feed in which one sensor sends most readings."""
    return rising_outputs(spark, base, "hot_sensor_readings")["alert"]


def rule_branches(spark: SparkSession, base: str) -> DataFrame:
    """Tag each reading with the branch chosen by the control value in force at its time."""
    control = read_table(spark, base, "rule_switches")
    tagged = asof_control(readings(spark, base), control)
    return tagged.select("seq", "id", "vc", "mode", branch_of("mode").alias("branch"))


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------
# Plain window functions state each job's result directly; the jobs above compute
# the same values without a per-sensor single-task window.

_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PREV_MAX = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

RUNNING_SUM_SQL = f"""
SELECT seq, id, vc, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS running_sum FROM sensor_readings"""

RUNNING_AVG_SQL = f"""
SELECT seq, id, avg(vc) OVER ({_RUN}) AS running_avg FROM sensor_readings"""

RUNNING_MAX_SQL = f"""
SELECT seq, id, max(vc) OVER ({_RUN}) AS max_vc, first_value(ts) OVER ({_RUN}) AS first_ts
FROM sensor_readings"""

RUNNING_MAX_BY_SQL = f"""
SELECT seq, id, best.s AS max_seq, best.t AS max_ts, best.v AS max_vc FROM (
  SELECT seq, id, arg_max({{'s': seq, 't': ts, 'v': vc}}, {{'v': vc, 'o': -seq}})
         FILTER (WHERE vc IS NOT NULL) OVER ({_RUN}) AS best
  FROM sensor_readings)"""

RUNNING_REDUCE_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS acc_ts, max(vc) OVER ({_RUN}) AS acc_vc
FROM sensor_readings"""

RUNNING_TOP3_SQL = f"""
SELECT seq, id, coalesce(list_slice(list_sort(
         list(vc) FILTER (WHERE vc IS NOT NULL) OVER ({_RUN}), 'DESC'), 1, 3), []) AS top3
FROM sensor_readings"""

RUNNING_MIN_SQL = f"""
SELECT seq, id, min(vc) OVER w AS min_vc, arg_min(ts, seq) OVER w AS first_ts,
       (min(early) OVER w)[2] AS early_seq, (min(early) OVER w)[3] AS early_ts,
       -((min(late) OVER w)[2]) AS late_seq, (min(late) OVER w)[3] AS late_ts
FROM (SELECT *, CASE WHEN vc IS NOT NULL THEN [vc, seq, ts] END AS early,
             CASE WHEN vc IS NOT NULL THEN [vc, -seq, ts] END AS late FROM sensor_readings)
WINDOW w AS ({_RUN})"""

SENSOR_TOTALS_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings FROM sensor_readings GROUP BY id"""

TOTAL_CHANGELOG_SQL = f"""
WITH c AS (
  SELECT id, seq, vc, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS nth
  FROM sensor_readings WHERE vc IS NOT NULL AND vc <> 0)
SELECT id, seq AS change_seq, true AS is_add, total AS vc_sum FROM c
UNION ALL
SELECT id, seq, false, total - vc FROM c WHERE nth > 1"""

CUMULATIVE_SUM_BY_TIME_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_sum
FROM sensor_readings"""

NAMED_WINDOW_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER w AS BIGINT) AS cum_sum, count(*) OVER w AS cum_cnt
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ROWS_FRAME_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_sum
FROM sensor_readings"""

TIME_RANGE_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT) AS range_sum
FROM sensor_readings"""

COUNT_WINDOW_PAIRS_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
SELECT id, (rn - 1) // 2 + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM p GROUP BY id, (rn - 1) // 2 + 1 HAVING count(*) = 2"""

COUNT_SLIDING_SQL = """
WITH p AS (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
         count(*) OVER w AS c, sum(vc) OVER w AS s
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, seq AS at_seq, CAST(c AS INTEGER) AS rows, CAST(s AS BIGINT) AS vc_sum
FROM p WHERE rn % 2 = 0"""


def _floor_to(expr: str, size: int, offset: int = 0) -> str:
    return f"({expr} - ((({expr} - {offset}) % {size}) + {size}) % {size})"


TUMBLING_SUM_SQL = f"""
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, {_floor_to('ts', 5000)} AS ws FROM sensor_readings) GROUP BY id, ws"""

TUMBLING_OFFSET_SQL = f"""
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 6000) AS window_end, count(*) AS cnt
FROM (SELECT *, {_floor_to('ts', 6000, 3000)} AS ws FROM sensor_readings) GROUP BY id, ws"""

SLIDING_SUM_SQL = f"""
WITH b AS (SELECT *, {_floor_to('ts', 2000)} AS s0 FROM sensor_readings),
w AS (SELECT id, vc, s0 AS ws FROM b UNION ALL SELECT id, vc, s0 - 2000 FROM b)
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 4000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, ws"""


def _sessions_sql(start: str, end: str, where: str, to_ts: str, extra: str) -> str:
    return f"""
WITH r AS (SELECT *, {start} AS s, {end} AS e FROM sensor_readings {where}),
o AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY s, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, {to_ts}(min(s)) AS session_start, {to_ts}(max(e)) AS session_end, count(*) AS cnt{extra}
FROM g GROUP BY id, sid"""


EVENT_SESSIONS_SQL = _sessions_sql("ts", "ts + 3000", "", "epoch_ms",
                                   ", CAST(sum(vc) AS BIGINT) AS vc_sum")

DYNAMIC_GAP_SESSIONS_SQL = _sessions_sql(
    "epoch_us(ingest_ts)", "epoch_us(ingest_ts) + CAST(vc AS BIGINT) * 1000000", "WHERE vc > 0",
    "make_timestamp", "")

_US = "epoch_us(ingest_ts)"

ARRIVAL_TIME_WINDOWS_SQL = f"""
WITH t AS (SELECT id, {_floor_to(_US, 10_000_000)} AS ws FROM sensor_readings),
b AS (SELECT id, {_floor_to(_US, 3_000_000)} AS s0 FROM sensor_readings),
sl AS (SELECT id, s0 AS ws FROM b UNION ALL SELECT id, s0 - 3000000 FROM b),
se AS ({_sessions_sql(_US, _US + " + 5000000", "", "make_timestamp", "")})
SELECT 'tumbling' AS kind, id, make_timestamp(ws) AS window_start,
       make_timestamp(ws + 10000000) AS window_end, count(*) AS cnt FROM t GROUP BY id, ws
UNION ALL
SELECT 'sliding', id, make_timestamp(ws), make_timestamp(ws + 6000000), count(*)
FROM sl GROUP BY id, ws
UNION ALL
SELECT 'session', id, session_start, session_end, cnt FROM se"""

ARRIVAL_WINDOW_SUM_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, {_floor_to(_US, 5_000_000)} AS ws FROM sensor_readings) GROUP BY id, ws"""

ARRIVAL_WINDOW_MEAN_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end,
       count(vc) AS n, avg(vc) AS avg_vc
FROM (SELECT *, {_floor_to(_US, 6_000_000, 3_000_000)} AS ws FROM sensor_readings) GROUP BY id, ws"""

ARRIVAL_WINDOW_PROCESS_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_total, list(seq ORDER BY seq) AS seqs
FROM (SELECT *, {_floor_to(_US, 6_000_000)} AS ws FROM sensor_readings) GROUP BY id, ws"""

_CLASSIFIED = f"""
WITH p AS (SELECT *, {_PREV_MAX} AS pm, {_floor_to('ts', 5000)} AS ws FROM sensor_readings),
c AS (SELECT *, CASE WHEN pm IS NULL OR pm - 5000 < ws + 5000 THEN 'on_time'
                     WHEN pm - 5000 < ws + 5000 + 3000 THEN 'refire' ELSE 'late' END AS status
      FROM p)"""

WATERMARK_WINDOWS_SQL = f"""
WITH p AS (SELECT *, {_PREV_MAX} AS pm, {_floor_to('ts', 5000)} AS ws FROM sensor_readings)
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM p WHERE pm IS NULL OR pm - 5000 < ws + 5000 GROUP BY id, ws"""

WATERMARK_TRACE_SQL = f"""
SELECT seq, ts, max(ts) OVER w AS max_ts, max(ts) OVER w - 3001 AS watermark,
       coalesce(ts <= {_PREV_MAX} - 3001, false) AS late
FROM sensor_readings WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

REFIRING_WINDOWS_SQL = _CLASSIFIED + """
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS cnt,
       count(*) FILTER (WHERE status = 'refire') AS refires
FROM c WHERE status <> 'late' GROUP BY id, ws"""

LATE_ROWS_SQL = _CLASSIFIED + """
SELECT seq, id, ts, vc, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end
FROM c WHERE status = 'late'"""

LATE_WINDOW_COUNTS_SQL = _CLASSIFIED + """
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS cnt
FROM c WHERE status <> 'late' GROUP BY id, ws"""

CLEAN_MINUTE_STATS_SQL = f"""
WITH p AS (SELECT *, {_PREV_MAX} AS pm,
                  row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS nth,
                  {_floor_to('ts', 60000)} AS ws
           FROM sensor_readings)
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, count(*) AS cnt,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM p WHERE nth = 1 AND (pm IS NULL OR pm - 5000 < ws + 60000) GROUP BY id, ws"""

LEVEL_JUMPS_SQL = """
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
WHERE abs(vc - prev_vc) > 10"""

FIRST_SEEN_REPLAY_SQL = """
SELECT seq, id, vc, first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts
FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id, vc ORDER BY seq)"""

FIRST_SEEN_DROP_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rn = 1"""

REDELIVERY_DEDUP_SQL = """
SELECT min(seq) AS seq, id, ts, vc FROM sensor_readings GROUP BY id, ts, vc"""

READING_TIMERS_SQL = """
SELECT 'record' AS kind, seq, id, ts AS time FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer', CAST(NULL AS BIGINT), id, ts + 5000 FROM sensor_readings"""

HEARTBEAT_ROWS_SQL = """
WITH f AS (SELECT id, CAST(min(ingest_ts) AS TIMESTAMP) AS f FROM sensor_readings GROUP BY id),
h AS (SELECT CAST(max(ingest_ts) AS TIMESTAMP) AS h FROM sensor_readings)
SELECT id, unnest(generate_series(f + INTERVAL 60 SECOND, h, INTERVAL 60 SECOND)) AS beat_time
FROM f, h WHERE f + INTERVAL 60 SECOND <= h"""

RULE_BRANCHES_SQL = """
WITH s AS (SELECT ts, (array_agg(value ORDER BY seq DESC))[1] AS value
           FROM rule_switches GROUP BY ts)
SELECT r.seq, r.id, r.vc, s.value AS mode,
       CASE WHEN s.value = 1 THEN 1 WHEN s.value = 2 THEN 2 ELSE 3 END AS branch
FROM sensor_readings r ASOF LEFT JOIN s ON r.ts >= s.ts"""

READINGS_WITH_CLOCK_SQL = "SELECT seq, id, ts, vc, CAST(ingest_ts AS TIMESTAMP) AS ingest_ts FROM sensor_readings"


def silence_gaps(spark: SparkSession, base: str, min_gap_ms: int = 600_000) -> DataFrame:
    """Stretches longer than ``min_gap_ms`` of event time in which a sensor sent
    nothing: the readings before and after each gap, in ``(ts, seq)`` order."""
    df = readings(spark, base)
    prev = running(df, ["id"], ["ts", "seq"], plan_segments(df, ["id"], "ts"),
                   {"_prev": ("max", F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq")))},
                   inclusive=False)
    gap = F.col("ts") - F.col("_prev.ts")
    return prev.where(gap > min_gap_ms).select(
        "id", F.col("_prev.seq").alias("before_seq"), F.col("seq").alias("after_seq"),
        windows.millis("_prev.ts").alias("gap_start"), windows.millis("ts").alias("gap_end"),
        gap.alias("gap_ms"))


def arrival_delay_profile(spark: SparkSession, base: str, late_ms: int = 5_000) -> DataFrame:
    """Per sensor and hour of arrival: readings, readings that arrived more than
    ``late_ms`` after their event time, and the mean and largest delay (ms)."""
    df = readings(spark, base)
    delay = F.unix_millis("ingest_ts") - F.col("ts")
    return df.groupBy("id", windows.floor_timestamp("ingest_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > late_ms, 1)).alias("late"),
        F.avg(delay).alias("avg_delay_ms"),
        F.max(delay).alias("max_delay_ms"))


SILENCE_GAPS_SQL = """
SELECT id, before_seq, after_seq, epoch_ms(pts) AS gap_start, epoch_ms(ts) AS gap_end,
       ts - pts AS gap_ms
FROM (SELECT id, seq AS after_seq, ts, lag(ts) OVER w AS pts, lag(seq) OVER w AS before_seq
      FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
WHERE ts - pts > 600000"""

ARRIVAL_DELAY_PROFILE_SQL = """
SELECT id, CAST(date_trunc('hour', ingest_ts) AS TIMESTAMP) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE epoch_ms(ingest_ts) - ts > 5000) AS late,
       avg(epoch_ms(ingest_ts) - ts) AS avg_delay_ms, max(epoch_ms(ingest_ts) - ts) AS max_delay_ms
FROM sensor_readings GROUP BY 1, 2"""

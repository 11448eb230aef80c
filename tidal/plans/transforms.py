"""Row-level jobs on readings: projection, filtering, routing, encoding,
time columns, partitioning, merging and user functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.functions import udfs
from tidal.operators import keyed
from tidal.operators.keyed import KeyedProcessor, RisingAlert
from tidal.sources.tables import read_table

READING_JSON = "seq long, id string, ts long, vc int"


def readings(spark: SparkSession, base: str) -> DataFrame:
    """The sensor readings with their declared schema."""
    return read_table(spark, base, "sensor_readings")


def project_readings(spark: SparkSession, base: str) -> DataFrame:
    """Rename and retype: one row out per row in."""
    return readings(spark, base).select(
        F.col("seq").alias("reading_id"), F.col("id").alias("sensor"),
        F.col("vc").alias("level"), F.timestamp_millis("ts").alias("event_time"))


def one_sensor(spark: SparkSession, base: str, sensor: str = "sensor_9") -> DataFrame:
    """Readings of one sensor; the equality filter reaches the Parquet scan."""
    return readings(spark, base).where(F.col("id") == sensor).select("seq", "id", "ts", "vc")


def sql_on_view(spark: SparkSession, base: str, view: str = "readings") -> DataFrame:
    """Register readings as a view and query it by name with SQL."""
    readings(spark, base).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, ts, vc FROM {view} WHERE id = 'sensor_9' AND vc >= 30")


def band_of(vc: str = "vc"):
    """The level band of a reading: low, mid, high, or null for no level."""
    c = F.col(vc)
    return F.when(c <= 5, "low").when(c < 10, "mid").when(c >= 10, "high")


def band_outputs(df: DataFrame) -> dict[str, DataFrame]:
    """The main output plus one named output per level band (null levels have no band)."""
    routed = df.select("seq", "id", "vc", band_of().alias("band"))
    out = {"main": routed}
    for band in ("low", "mid", "high"):
        out[band] = routed.where(F.col("band") == band)
    return out


def level_bands(spark: SparkSession, base: str) -> DataFrame:
    """The main output of the band routing: every reading with its band."""
    return band_outputs(readings(spark, base))["main"]


def keyed_placement(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition by sensor id so every sensor's rows share one partition."""
    df = readings(spark, base).select("seq", "id", "ts", "vc")
    return df.repartition(partitions, "id") if partitions else df.repartition("id")


def rebalanced(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Spread rows evenly over ``partitions`` whatever the sensor: round-robin
    placement ignores the key, so the hot sensor is split up."""
    return readings(spark, base).select("seq", "id", "ts", "vc").repartition(partitions)


def with_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Exact event time and event time truncated to the whole second (floor)."""
    return readings(spark, base).select(
        "seq", "ts", F.timestamp_millis("ts").alias("event_time"),
        F.timestamp_seconds(F.floor(F.col("ts") / 1000)).alias("event_second"))


def with_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Append the processing time: one value per query (or per micro-batch)."""
    return readings(spark, base).select("seq", "id", F.current_timestamp().alias("proc_time"))


def encode_readings(df: DataFrame) -> DataFrame:
    """JSON payloads with explicit nulls."""
    return df.select("seq", F.to_json(F.struct("seq", "id", "ts", "vc"),
                                      {"ignoreNullFields": "false"}).alias("payload"))


def decode_readings(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode JSON payloads back to typed reading columns."""
    return df.select("*", F.from_json(payload, READING_JSON).alias("_r")) \
        .select("seq", payload, "_r.id", "_r.ts", "_r.vc")


def json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Readings encoded as JSON payloads and decoded back."""
    return decode_readings(encode_readings(readings(spark, base)))


def connect_co_map(spark: SparkSession, base: str) -> DataFrame:
    """Two differently typed inputs mapped to one shape and merged."""
    r = readings(spark, base).select(
        F.lit("reading").alias("origin"), F.col("seq").alias("ref"),
        (F.col("vc").cast("long") * F.col("vc").cast("long")).cast("string").alias("out"))
    t = read_table(spark, base, "text_lines").select(
        F.lit("line").alias("origin"), F.col("line_id").alias("ref"),
        F.concat(F.col("line"), F.lit("_seen")).alias("out"))
    return r.unionByName(t)


def id_length(spark: SparkSession, base: str) -> DataFrame:
    """Sensor id length in UTF-16 units through the function registered by name."""
    name = udfs.register_utf16_length(spark)
    readings(spark, base).createOrReplaceTempView("readings_for_length")
    return spark.sql(f"SELECT seq, id, {name}(id) AS id_len FROM readings_for_length")


def split_id(spark: SparkSession, base: str, outer: bool = True) -> DataFrame:
    """Each reading with the pieces of its id; with ``outer`` also readings whose id has none.

    The inner form calls the registered table function.  For the outer one Spark would join
    the readings to the distinct ids, so that form generates the pieces row by row.
    """
    if outer:
        return readings(spark, base).select("seq", "id", F.posexplode_outer(udfs.split_pieces("id")).alias("pos", "piece"))
    name = udfs.register_split_pieces(spark)
    readings(spark, base).createOrReplaceTempView("readings_for_split")
    return spark.sql(f"SELECT r.seq, r.id, p.pos, p.piece FROM readings_for_split r, "
                     f"LATERAL {name}(r.id) p")


def mean_level(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor mean through the aggregate registered for SQL."""
    df = readings(spark, base)
    return udfs.mean_by(df, ["id"], "vc", "seq", df.count(), "avg_vc")


def top2_ranked(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Each sensor's ``n`` highest levels with ranks, from a table aggregate."""
    df = readings(spark, base).where(F.col("vc").isNotNull()).select("id", "vc")
    return udfs.table_aggregate(
        df, ["id"], udfs.top_n_accumulator(n, "vc", ["id"]), udfs.top_n_emitter(n, "vc", "id"),
        "id string, vc int", "id string, value int, rank int")


def label_readings(spark: SparkSession, base: str) -> DataFrame:
    """Map with set-up and tear-down once per task; labels are ``id:vc``."""
    def label(pdf: pd.DataFrame, state, ctx) -> pd.DataFrame:
        vc = pdf["vc"].map(lambda v: "" if pd.isna(v) else str(int(v)))
        return pd.DataFrame({"seq": pdf["seq"], "label": pdf["id"] + ":" + vc})
    return udfs.map_with_setup(readings(spark, base).select("seq", "id", "vc"), label,
                               "seq long, label string")


class SensorProcess(KeyedProcessor):
    """Demonstration keyed process: per sensor, a running count (``count``
    rows), level jumps over 10 (``jump`` side output) and the 5-second rising
    timer (``alert`` side output, alert instant in epoch microseconds)."""

    def __init__(self):
        self.rising = RisingAlert(5_000_000)

    def start(self, key):
        return {"n": 0, "prev": None, "rising": self.rising.start(key)}

    def process(self, key, rows, state):
        n0 = state["n"]
        state["n"] += len(rows)
        counts = pd.DataFrame({"tag": "count", "id": key[0], "seq": rows["seq"].to_numpy(),
                               "value": range(n0 + 1, state["n"] + 1)})
        levels = rows[rows["vc"].notna()]
        prev = levels["vc"].shift(1)
        if len(levels):
            prev.iloc[0] = state["prev"] if state["prev"] is not None else float("nan")
            state["prev"] = int(levels["vc"].iloc[-1])
        jumps = levels[(levels["vc"] - prev).abs() > 10]
        jump_rows = pd.DataFrame({"tag": "jump", "id": key[0], "seq": jumps["seq"].to_numpy(),
                                  "value": jumps["vc"].astype("int64").to_numpy()})
        return pd.concat([counts, jump_rows, self._alerts(self.rising.process(key, rows, state["rising"]))],
                         ignore_index=True)

    def finish(self, key, state):
        return self._alerts(self.rising.finish(key, state["rising"]))

    @staticmethod
    def _alerts(alerts):
        if alerts is None or not len(alerts):
            return None
        return pd.DataFrame({"tag": "alert", "id": alerts["id"], "seq": alerts["armed_seq"],
                             "value": alerts["alert_time"].astype("int64") // 1000})


def keyed_process_demo(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor keyed process with state, a timer and tagged side outputs."""
    return keyed.keyed_process(readings(spark, base), ["id"], ["seq"], SensorProcess(),
                               "tag string, id string, seq long, value long",
                               columns=["id", "seq", "vc", "ingest_ts"])


# --- reference SQL (DuckDB dialect, tables as views under their names) -------------

PROJECT_READINGS_SQL = """
SELECT seq AS reading_id, id AS sensor, vc AS level, epoch_ms(ts) AS event_time
FROM sensor_readings"""

ONE_SENSOR_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_9'"

SQL_ON_VIEW_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_9' AND vc >= 30"

LEVEL_BANDS_SQL = """
SELECT seq, id, vc, CASE WHEN vc <= 5 THEN 'low' WHEN vc < 10 THEN 'mid'
                         WHEN vc >= 10 THEN 'high' END AS band
FROM sensor_readings"""

ALL_READINGS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

EVENT_TIME_SQL = """
SELECT seq, ts, epoch_ms(ts) AS event_time,
       epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS event_second
FROM sensor_readings"""

CONNECT_CO_MAP_SQL = """
SELECT 'reading' AS origin, seq AS ref, CAST(CAST(vc AS BIGINT) * vc AS VARCHAR) AS out
FROM sensor_readings
UNION ALL
SELECT 'line', line_id, line || '_seen' FROM text_lines"""

ID_LENGTH_SQL = r"""
SELECT seq, id, CAST(length(id) + length(regexp_replace(id, '[\x{0000}-\x{FFFF}]', '', 'g'))
                     AS INTEGER) AS id_len
FROM sensor_readings"""

SPLIT_ID_SQL = """
WITH p AS (SELECT seq, id, CASE WHEN id = '' THEN ['']
                                WHEN regexp_replace(id, '_+$', '') = '' THEN []
                                ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts
           FROM sensor_readings)
SELECT seq, id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS piece
FROM p, range(1, len(parts) + 1) r(i)
UNION ALL
SELECT seq, id, NULL, NULL FROM p WHERE len(parts) = 0"""

MEAN_LEVEL_SQL = "SELECT id, avg(vc) AS avg_vc FROM sensor_readings GROUP BY id"

TOP2_RANKED_SQL = """
SELECT id, vc AS value, CAST(rn AS INTEGER) AS rank FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rn <= 2"""

LABEL_READINGS_SQL = """
SELECT seq, id || ':' || coalesce(CAST(vc AS VARCHAR), '') AS label FROM sensor_readings"""

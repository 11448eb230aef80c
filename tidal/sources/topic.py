"""Reading message topics.

A Kafka topic is read with Spark's Kafka source into the same frame columns
the stored topic table has (topic, partition, offset, broker_ts, key, value),
so decoding and streaming jobs work on either.  The Kafka connector package
must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_frames(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str | None = None, group_id: str | None = None,
                 streaming: bool = True, options: dict | None = None) -> DataFrame:
    """Frames of ``topic`` with partition and offset kept for ordering and replay.

    By default a stream starts at the latest offsets and a batch reads from the earliest.
    """
    starting_offsets = starting_offsets or ("latest" if streaming else "earliest")
    reader = (spark.readStream if streaming else spark.read).format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic) \
        .option("startingOffsets", starting_offsets)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))

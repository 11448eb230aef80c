"""Publishing rows as keyless JSON messages to a Kafka topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, fields: Sequence[str] = ("id", "ts", "vc")) -> DataFrame:
    """Add ``value``: a JSON object of ``fields``, nulls written as JSON null."""
    return df.withColumn("value", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def publish(df: DataFrame, topic: str, bootstrap_servers: str, options: dict | None = None) -> None:
    """Write the ``value`` column to ``topic`` with no message key (needs the
    Kafka connector on the classpath)."""
    writer = df.select(F.col("value").cast("string")).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def kafka_batch_publisher(topic: str, bootstrap_servers: str,
                          options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each micro-batch's ``value`` column."""
    def run(batch: DataFrame, batch_id: int) -> None:
        publish(batch, topic, bootstrap_servers, options)
    return run

"""Replay-safe micro-batch sinks and a bounded-run helper for Structured Streaming.

``foreachBatch`` hands each micro-batch a batch id that is stable across
restarts: a batch that was started but not committed is replayed with the same
id.  Writing each batch into its own ``_batch=<id>`` partition with dynamic
partition overwrite makes a replay replace, not duplicate, its output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidal.session import rocksdb_state
from tidal.sources.tables import is_dir

BATCH = "_batch"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``path/_batch=<id>``, replacing a replayed copy."""
    batch.withColumn(BATCH, F.lit(int(batch_id))).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a folder written by :func:`write_batch` (with its batch id column).

    With ``schema`` a folder without rows, or none at all, gives an empty table.
    """
    if schema and not is_dir(spark, path):
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} long")
    return reader.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The last emitted row per key of an update-mode changelog written by batches."""
    df = read_batches(spark, path, schema)
    cols = [c for c in df.columns if c != BATCH]
    last = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).select(*cols)


def run_until_done(writer_start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> None:
    """Start a query whose trigger is ``availableNow`` and wait for it to finish."""
    query = writer_start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def stop_after_batches(query: StreamingQuery, batches: int) -> None:
    """Stop a running query once it has finished ``batches`` micro-batches since its start."""
    while query.isActive and len({p.batchId for p in query.recentProgress if p.numInputRows}) < batches:
        query.awaitTermination(0.2)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def start_batches(rows: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None],
                  interval: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``step``: all there is, or for ever at an ``interval``.

    Its state lives in RocksDB, the only store that keeps timers.
    """
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    with rocksdb_state(rows.sparkSession):
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def publish_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to ``path/batch=<id>`` in one step, for another stream to read.

    The rows go to a hidden folder that is renamed once complete.  A replayed batch that was
    already published is left as it is, so readers never see a row twice.
    """
    jvm, conf = batch.sparkSession.sparkContext._jvm, batch.sparkSession.sparkContext._jsc.hadoopConfiguration()
    final, hidden = (jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
                     for name in (f"batch={int(batch_id)}", f".{int(batch_id)}-{uuid.uuid4().hex}"))
    files = final.getFileSystem(conf)
    if not files.exists(final):
        batch.write.parquet(hidden.toString())
        if not files.rename(hidden, final):
            raise OSError(f"could not publish {final}")


def published(spark: SparkSession, path: str, files: int | None = None) -> DataFrame:
    """A stream over what :func:`publish_batch` wrote, at most ``files`` files at a time."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(path).drop("batch")

"""Globally shuffled training shards, written by a two-pass external shuffle.

The first pass scatters records over buckets that fit in one task's memory, by seeded
hashes; the second runs a Fisher-Yates shuffle inside each bucket and writes it as one
file.  A shard is a folder of such files.  Which shard a record belongs to depends on
its key and the number of shards alone, so adding a shard moves records only into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidal.session import run_dir

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash of ``key`` is highest (rendezvous hashing).

    One more shard only adds one more candidate: a key stays or moves to the new shard.
    Null keys belong together, like any other key.
    """
    weights = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.struct(F.xxhash64(key, i, F.lit(seed)).alias("weight"), i.alias("shard")))
    return F.array_max(weights)["shard"]


def record_bytes(df: DataFrame) -> Column:
    """Bytes of a record's strings and binaries, and eight for each other column."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) if kind in ("string", "binary")
             else F.lit(8) for name, kind in df.dtypes]
    return sum(sizes, F.lit(0)).cast("long")


def write_shards(df: DataFrame, path: str, key: str, shards: int, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``df`` to ``path`` as ``shards`` folders of shuffled records; the written table.

    Each file holds ``record`` (the whole input row, so its column names clash with
    nothing), ``bucket`` and ``position`` inside the bucket.  Buckets are dealt by record
    position, so neither repeated rows nor a key that holds most records fill one bucket.
    The input should be a table, or checkpointed: a repeated task then deals its records
    to the same buckets.  An empty input writes an empty table.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    placed = df.select(shard_of(F.col(f"`{key}`"), shards, seed).alias("shard"),
                       record_bytes(df).alias("bytes"), record.alias("record"))
    largest = placed.groupBy("shard").agg(F.sum("bytes").alias("bytes")).agg(F.max("bytes")).first()[0]
    per_shard = max(1, -(-(largest or 0) // bucket_bytes))

    scattered = (
        placed.withColumn("place", F.monotonically_increasing_id())
        .select((F.col("shard") * per_shard
                 + F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(per_shard))).cast("int").alias("bucket"),
                F.struct("place", "record").alias("entry"))
        .repartitionById(shards * per_shard, F.col("bucket")))
    # Entries arrive in any order; sorting by place makes the seeded shuffle repeatable.
    shuffled = (
        scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("bucket", F.posexplode(F.shuffle("entries", seed)).alias("position", "entry")))
    placed = shuffled.select((F.col("bucket") / per_shard).cast("int").alias("shard"), "bucket", "position",
                             "entry.record")
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def with_slots(written: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``position`` of ``rows``, a projection of ``written``, by ``slot``.

    Slots count a shard's records from 0 without gaps.  Project the rows to what is
    needed first: they may be shuffled to meet the buckets' starts.
    """
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (rows.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("_start") + F.col("position"))
            .drop("bucket", "position", "_start"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents into 24 shards and report each one's place.

    ``size`` counts the text's UTF-8 bytes and eight more, ``text_crc32`` lets a reader
    verify the copy, and ``grown_shard`` is the shard if there were one more.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = write_shards(documents, run_dir(spark, "shards"), "doc_id", shards)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    rows = written.select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "bucket", "position")
    return with_slots(written, rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))

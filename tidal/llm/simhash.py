"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared bit-sliced: a block's candidates are stored as one bit vector
per bit position, so a single bitwise operation updates the distance of 64 candidates.
Only fingerprints that agree on some choice of bit groups meet in a block; with more
groups than allowed differences, no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.llm.components import connected_components
from tidal.llm.store import fresh_name, land

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
# Fingerprints compared as one block, and the most that one side of a split bucket holds.
BLOCK = 256
CHUNK = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: bits set in over half of its shingles' hashes.

    Shingles are runs of ``words`` ASCII-space-separated words with A-Z in lower case,
    counted as often as they occur; a shorter text is one shingle, an empty one has 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    runs = [tokens[i:] for i in range(words)] if len(tokens) >= words else [[b" ".join(tokens)]]
    hashed = xxhash.xxh64_intdigest
    counts, total = np.zeros(BITS, np.int64), 0
    shingles = map(b" ".join, zip(*runs))
    while len(part := np.fromiter((hashed(s, SEED) for _, s in zip(range(8192), shingles)), np.uint64)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


@F.pandas_udf(T.LongType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprints as signed 64-bit integers."""
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def planes(prints: np.ndarray) -> np.ndarray:
    """A row of packed words per bit position: bit j of a row is that bit of print j."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(queries: np.ndarray, vertical: np.ndarray, size: int, max_bits: int) -> np.ndarray:
    """Whether each query is at most ``max_bits`` from each of ``size`` vertically stored prints.

    Carry-save counters hold the distances, one bit vector per binary digit.  They start so
    that passing ``max_bits`` carries out of the top digit, which marks a candidate as too
    far.  The block is abandoned once all its candidates are.
    """
    digits = max(1, max_bits.bit_length())
    start = (1 << digits) - 1 - max_bits
    full = ~np.uint64(0)
    shape = (len(queries), vertical.shape[1])
    counters = [np.full(shape, full if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    far = np.zeros(shape, np.uint64)
    for bit in range(BITS):
        ones = np.where(queries >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
        carry = vertical[bit][None, :] ^ ones[:, None]
        for counter in counters:
            carry_out = counter & carry
            counter ^= carry
            carry = carry_out
        far |= carry
        if bit % 8 == 7 and (far == full).all():
            return np.zeros((len(queries), size), bool)
    return np.unpackbits(~far.view(np.uint8), axis=1, bitorder="little")[:, :size].astype(bool)


def links_in_block(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the same prints as all close pairs of the block, at most one per print."""
    vertical = planes(prints)
    label = np.arange(len(prints))
    for at in range(0, len(prints), BLOCK):
        rows, cols = np.nonzero(within(prints[at:at + BLOCK], vertical, len(prints), max_bits))
        a, b = label[rows + at], label[cols]
        if not (apart := a != b).any():
            continue
        root = {}

        def find(x: int) -> int:
            while x in root:
                x = root[x]
            return x

        for x, y in np.unique(np.stack([a[apart], b[apart]], 1), axis=0).tolist():
            x, y = find(x), find(y)
            if x != y:
                root[max(x, y)] = min(x, y)
                yield x, y
        moved = np.arange(len(prints))
        for x in root:
            moved[x] = find(x)
        label = moved[label]


def agreeing_bits(max_bits: int, groups: int) -> list[list[int]]:
    """Bit masks, as groups of positions, of which any close pair agrees on one in full."""
    parts = np.array_split(np.arange(BITS), groups)
    return [np.concatenate(chosen).tolist() for chosen in combinations(parts, groups - max_bits)]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct 64-bit ``fingerprint`` values of ``prints``.

    They connect exactly what all pairs at most ``max_bits`` apart connect, in a number
    that grows with the fingerprints, not with the pairs.  Fingerprints that agree on a
    mask share a bucket; a large bucket is cut into chunks, and each pair of chunks is
    compared by itself.
    """
    masks = [sum(1 << bit for bit in bits) for bits in agreeing_bits(max_bits, max_bits + 3)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(signed)]))
    keyed = prints.select("fingerprint").distinct().select("fingerprint", keys.alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    met = keyed.join(sizes, "key").select("fingerprint", "key", chunks.alias("chunks"), own.alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    placed = met.select("fingerprint", "key", "own", other.alias("other")).select(
        "fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole buckets, several small ones at a time; the last of a batch waits for the next."""
        def linked(part: np.ndarray) -> pd.DataFrame:
            values = np.unique(part).view(np.uint64)
            found = np.array(list(links_in_block(values, max_bits)), int).reshape(-1, 2)
            return pd.DataFrame({"a": values[found[:, 0]].view(np.int64), "b": values[found[:, 1]].view(np.int64)})

        waiting = pd.DataFrame({"fingerprint": [], "bucket": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([waiting, batch], ignore_index=True)
            bucket, values = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy()
            ends = np.flatnonzero(np.diff(bucket)) + 1
            at = 0
            for k, end in enumerate(ends):
                if end - at >= BLOCK or k == len(ends) - 1:
                    yield linked(values[at:end])
                    at = end
            waiting = rows[at:]
        yield linked(waiting["fingerprint"].to_numpy())

    return (placed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows belong together if a chain of fingerprints, each at most ``max_bits`` from the
    next, connects them; ``component_id`` is the smallest id among them.  Empty and null
    texts share the fingerprint 0.  Repeated rows are kept.  A component whose ids are all
    null has a null ``component_id``.
    """
    prints = land(docs.select(F.col(doc_id).alias("doc_id"), text_fingerprint(F.col(text)).alias("fingerprint")),
                  "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = connected_components(close_links(prints, max_bits))
    rooted = classes.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "component").join(firsts, "component").drop("component")
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the smallest id's, and of its repeated rows one.

    Only groups' other members are looked up and left out.  Rows without an id stay if
    their whole group has none, one of them.
    """
    numbered = fresh_name(docs, "row")
    stored = land(docs.withColumn(numbered, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(stored.select(F.struct(
        F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col(numbered).alias("row")).alias("doc_id"),
        F.col(text).alias("text")))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id.row").alias(numbered))
    return stored.join(copies, numbered, "left_anti").drop(numbered)


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents into near-duplicates at most two fingerprint bits apart."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")

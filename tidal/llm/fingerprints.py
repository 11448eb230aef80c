"""SimHash fingerprints of texts, and all fingerprints within a few bits of each other.

The terms of a text are its runs of five words.  Each term's hash votes on every bit of the
fingerprint, for or against, as often as the term occurs; the majority decides.  Texts that
share most of their terms get fingerprints that differ in few bits.

Close fingerprints are found with permuted block tables.  The 64 bits are cut into blocks,
and each table puts another choice of blocks in front.  Fingerprints within the radius
differ in few blocks, so they agree on the leading bits of some table and meet there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_WORDS = 5
RADIUS = 3
# More blocks mean more tables with longer leading bits, for more fingerprints.
BLOCKS = 6
BITS = 64
SPLIT = r"[^\p{L}\p{N}]+"
# Bits i and i + 32 of a hash, counted in the two halves of one long.
LANES = (1 << 32) | 1


def term_hashes(text: Column, words: int = TERM_WORDS) -> Column:
    """Hashes of all runs of ``words`` words, repeats included; a shorter text is one run."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPLIT), lambda word: word != "")
    # An array of one binds the words, so that they are computed once for all runs.
    return F.flatten(F.transform(F.array(found), lambda all_words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_words) - words, F.lit(0))),
        lambda at: F.xxhash64(F.slice(all_words, at + 1, words)))))


def fingerprints(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                 words: int = TERM_WORDS) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` (a long) of every row of ``docs``.

    Votes are added up before and after one shuffle, so a very long text is never held as
    terms in one place, and neither texts nor terms are shuffled.  Null and empty texts, and
    those without a letter or digit, share one fingerprint.  Repeated rows each get theirs.
    """
    kept = [F.col(f"`{name}`").alias(f"kept{i}") for i, name in enumerate(keep)]
    names = [f"kept{i}" for i in range(len(keep))]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *kept, F.col(f"`{text}`").alias("text"))
    terms = rows.select("row", *names, F.explode(term_hashes(F.col("text"), words)).alias("term"))
    votes = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(LANES))).alias(f"votes{i}") for i in range(BITS // 2)]
    counted = terms.groupBy("row", *names).agg(F.count("*").alias("terms"), *votes)

    def bit(place: int) -> Column:
        both = F.col(f"votes{place % 32}")
        count = F.shiftrightunsigned(both, 32) if place >= 32 else both.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(2 * count > F.col("terms"), F.lit(signed(1 << place))).otherwise(F.lit(0).cast("long"))

    return counted.select(*[F.col(old).alias(new) for old, new in zip(names, keep)],
                          reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def signed(bits: int) -> int:
    """64 bits as the long that Spark stores them in."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits; about a half for unrelated texts, 1 for equal ones."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def leading_bits(radius: int, blocks: int) -> list[int]:
    """For each table, a mask of the blocks that it puts in front."""
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:])]
    return [signed(sum(chosen)) for chosen in combinations(masks, blocks - radius)]


def close_pairs(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``a``, ``b`` of different fingerprints at most ``radius`` bits apart, both ways round.

    ``prints`` needs a column ``fingerprint``; equal ones count once, so copies add no pairs.
    A pair that meets in several tables is reported by the first.  Null fingerprints have no
    pairs.  ``blocks`` must exceed ``radius``.
    """
    masks = leading_bits(radius, blocks)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("lead"))
                                 for i, mask in enumerate(masks)]))
    placed = prints.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", tables.alias("key"))
    left, right = (placed.select("key.table", "key.lead", F.col("fingerprint").alias(name)) for name in "ab")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(mask)) == 0, F.lit(i)) for i, mask in enumerate(masks)])
    return (left.join(right, ["table", "lead"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(apart) <= radius) & (first == F.col("table")))
            .select("a", "b"))


def neighbour_counts(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """For each different ``fingerprint``, how many other rows of ``prints`` lie within ``radius`` bits."""
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    others = (close_pairs(sizes, radius, blocks).join(sizes.withColumnRenamed("fingerprint", "b"), "b")
              .groupBy(F.col("a").alias("fingerprint")).agg(F.sum("rows").alias("others")))
    return sizes.join(others, "fingerprint", "left").select(
        "fingerprint", (F.col("rows") - 1 + F.coalesce("others", F.lit(0))).alias("neighbours"))

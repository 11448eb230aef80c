"""A Merkle tree over a table: one digest for all rows, and for each row a proof that it belongs.

The rows of a group (such as a source) are its leaves, in order; every 16 neighbours become a
node.  The groups' roots are the leaves of a last tree, whose root stands for the table.

A leaf's rank in its group, written in base 16, says where it hangs.  Inside blocks of 16^3
leaves the digits are grouped away one by one, each time nesting the children in their
parent, so a block is one row that holds its whole subtree.  Blocks are in turn the leaves
of the next round, so no task holds more than a block, however large a group is.  On the way
back, blocks are unfolded into their leaves, and each level adds the siblings it sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidal.llm.store import land

FANOUT = 16
# Digits grouped away in one block.
LEVELS = 3


def row_digest(*columns: str | Column) -> Column:
    """Digest of values, each written as its length in UTF-8 bytes, a colon and itself; ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``at``, counted from 0 in each ``group``, and the group's ``total``.

    Spark sorts the whole table into ranges, which also cut a group that holds most rows.
    Only each range's rows per group are then counted, to see what goes before it.
    """
    placed = land(leaves.orderBy("group", *order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33).alias("part")
    counts = placed.groupBy("group", part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("group", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("group")).alias("total"))
    return placed.withColumn("part", part).join(starts, ["group", "part"]).withColumn(
        "at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def fold_blocks(leaves: DataFrame) -> DataFrame:
    """One row per ``group`` and block of leaves: its place ``at``, ``digest`` and whole subtree ``nodes``.

    ``leaves`` has ``group``, ``at``, ``digest``, ``total`` (of the group) and ``row``, which is
    carried along.  The result's ``total`` counts the group's blocks and ``leaves`` its leaves.
    A group is finished once it has a single node.
    """
    digits = [F.floor(F.col("at") / FANOUT ** level % FANOUT).cast("int").alias(f"digit{level}") for level in range(LEVELS)]
    rows = leaves.select("group", F.floor(F.col("at") / FANOUT ** LEVELS).alias("at"), *digits, "digest", "total",
                         F.col("total").alias("leaves"), F.col("row").alias("nodes")).repartition("group", "at")
    for level in range(LEVELS):
        keys = ["group", "at", *[f"digit{i}" for i in range(level + 1, LEVELS)]]
        child = F.struct(F.col(f"digit{level}").alias("digit"), "digest", "nodes")
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(child)).alias("nodes"),
                                       F.first("total").alias("total"), F.first("leaves").alias("leaves"))
        digests = F.array_join("nodes.digest", "")
        rows = rows.select(*keys, "nodes", "leaves", F.ceil(F.col("total") / FANOUT).alias("total"),
                           F.when(F.col("total") > 1, F.sha2(digests, 256)).otherwise(digests).alias("digest"))
    return rows


def unfold_blocks(blocks: DataFrame) -> DataFrame:
    """The leaves of ``blocks``, each with its ``path``: the siblings before and after it on every
    level of the block, then the block's own path."""
    rows = blocks.select("group", "top", "path", "leaves", "at", "nodes")
    for level in reversed(range(LEVELS)):
        digests, place = F.col("nodes.digest"), F.col("place")
        siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
                            F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("after"))
        longer = F.when(F.col("leaves") > FANOUT ** level, F.concat(F.array(siblings), "path")).otherwise(F.col("path"))
        rows = rows.select("*", F.posexplode("nodes").alias("place", "node")).select(
            "group", "top", longer.alias("path"), "leaves", (F.col("at") * FANOUT + F.col("node.digit")).alias("at"),
            F.col("node.digest").alias("digest"), F.col("node.nodes").alias("nodes"))
    return rows.withColumnRenamed("nodes", "row")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Rounds of blocks over ``leaves``, each over the one before, until every group has one block."""
    rounds = [land(fold_blocks(leaves), "blocks")]
    while not rounds[-1].where("total > 1").isEmpty():
        rounds.append(land(fold_blocks(rounds[-1].withColumn("row", F.lit(0))), "blocks"))
    return rounds


def prove(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves below ``rounds`` with their path up to the group's root and on along the root's own.

    ``tops`` has ``group``, that ``path``, and ``top``, which is handed to the group's leaves.
    Only blocks are joined, one row each; leaves get their path by unfolding them.
    """
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        above = unfold_blocks(blocks.drop("digest", "total").join(above.select("group", "at", "top", "path"), ["group", "at"]))
    return above


def merkle_manifest(df: DataFrame, leaf: Column, group: str, order: list[str]) -> DataFrame:
    """Each row's ``leaf``, ``subroot`` (its group's root), ``root`` (the table's) and ``path``, beside
    the ``row`` itself as a struct.

    ``leaf`` is the digest of a row, such as :func:`row_digest` of its columns.  A group's rows
    are ordered by ``order``, nulls first; repeated rows each have a leaf.  Groups are ordered
    by the UTF-8 bytes of their names, after the null group.  An empty table has no root and an
    empty result.  Columns of ``df`` may have any name, but not be maps.
    """
    named = F.when(F.col(f"`{group}`").isNull(), "").otherwise(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")))
    keys = [F.col(f"`{name}`").alias(f"key{i}") for i, name in enumerate(order)]
    leaves = df.select(named.alias("group"), *keys, leaf.alias("digest"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    rounds = grow(numbered(leaves, [*[f"key{i}" for i in range(len(order))], "digest"]))

    subroots = rounds[-1].select(F.lit("").alias("group"), "digest", F.col("group").alias("row"))
    last = grow(numbered(subroots, ["row"]))
    nowhere = F.array().cast("array<struct<before:string,after:string>>")
    groups = prove(last, last[-1].select("group", F.col("digest").alias("top"), nowhere.alias("path")))
    tops = groups.select(F.col("row").alias("group"), "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return prove(rounds, tops).select("row", F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; the table's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))

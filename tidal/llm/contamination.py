"""Benchmark passages inside training documents, also with a few edits.

Letters and digits are compared, in lower case.  By the q-gram lemma, a passage with k
edits still shares all but k*q of its q-grams with the document, nearly on one diagonal
(position in the document less position in the item).  Shared q-grams are counted in
overlapping bands of diagonals; bands with enough are verified by alignment in that band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.llm.store import fresh_name

Q = 10
EDIT_RATE = 0.08
BLOCK_ITEMS = 10_000
WINDOW = 1 << 20
SLOTS = 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("edits", T.IntegerType())]))


@cache
def is_letter() -> np.ndarray:
    """For each code point, whether it is a letter or digit."""
    return np.fromiter(map(str.isalnum, map(chr, range(0x110000))), bool, 0x110000)


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of ``text`` with their positions."""
    lowered = text.replace("İ", "i").lower()  # the one letter that becomes two
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.flatnonzero(is_letter()[points])
    return points[places], places


def grams(points: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` letters from each position on."""
    hashed = np.zeros(max(0, len(points) - Q + 1), np.uint64)
    wide = points.astype(np.uint64)
    for i in range(Q):
        hashed *= FACTOR
        hashed += wide[i:i + len(hashed)]
    return hashed


def edit_budget(length: int) -> int:
    """Edits allowed in an item: a share of its letters, but few enough that one q-gram must survive."""
    return min(int(length * EDIT_RATE), length // Q - 1)


def words(points: np.ndarray, places: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Start, end and letters of each run of letters that nothing parts."""
    ends = [*(np.flatnonzero(np.diff(places) > 1) + 1).tolist(), len(points)] if len(points) else []
    return [(start, end, points[start:end].tobytes()) for start, end in zip([0, *ends], ends)]


class ItemIndex:
    """The q-grams of a block of benchmark items, and the words of those too short to have any."""

    def __init__(self, items: tuple[tuple[int, str], ...]) -> None:
        self.short: dict[tuple[bytes, ...], list[int]] = {}
        for i, text in items:
            if 0 < len((found := letters(text))[0]) < Q:
                self.short.setdefault(tuple(word for *_, word in words(*found)), []).append(i)
        self.counts = sorted({len(item) for item in self.short})
        kept = [(i, points) for i, text in items if len(points := letters(text)[0]) >= Q]
        self.ids = [i for i, _ in kept]
        self.items = [points for _, points in kept]
        self.budget = np.array([edit_budget(len(p)) for p in self.items], int)
        self.least = np.array([len(p) - Q + 1 - Q * k for p, k in zip(self.items, self.budget.tolist())], int)
        self.width = np.maximum(1, self.budget)
        self.longest = max(map(len, self.items), default=0)
        hashed = [grams(p) for p in self.items]
        owner = np.repeat(np.arange(len(hashed)), [len(h) for h in hashed])
        offset = np.concatenate([np.zeros(0, int), *[np.arange(len(h)) for h in hashed]])
        hashed = np.concatenate([np.zeros(0, np.uint64), *hashed])
        order = np.argsort(hashed, kind="stable")
        self.owner, self.offset = owner[order], offset[order]
        self.values, self.first, self.count = np.unique(hashed[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << SLOTS, bool)
        self.present[self.values >> np.uint64(64 - SLOTS)] = True

    def shared(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of each q-gram that ``points`` shares with an item."""
        hashed = grams(points)
        at = np.flatnonzero(self.present[hashed >> np.uint64(64 - SLOTS)])
        entry = np.minimum(np.searchsorted(self.values, hashed[at]), len(self.values) - 1)
        real = self.values[entry] == hashed[at]
        at, entry = at[real], entry[real]
        count = self.count[entry]
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        listed = np.repeat(self.first[entry], count) + steps
        return self.owner[listed], np.repeat(at, count) - self.offset[listed]

    def candidates(self, points: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items, and the first diagonal of each band that holds enough of their q-grams."""
        item, diagonal = self.shared(points)
        if len(item) < self.least.min():
            return
        strip = (diagonal + self.longest) // self.width[item]
        span = int(strip.max()) + 2
        # A band is two strips wide, so each diagonal counts in two bands.
        keys, counts = np.unique(np.concatenate([item * span + strip, item * span + strip + 1]), return_counts=True)
        for key in keys[counts >= self.least[keys // span]].tolist():
            yield key // span, (key % span - 1) * int(self.width[key // span]) - self.longest

    def find(self, points: np.ndarray) -> set[tuple[int, int, int, int]]:
        """Item, start, end and edits of each passage."""
        found = set()
        for item, diagonal in self.candidates(points):
            match = align(self.items[item], points, diagonal, diagonal + 2 * int(self.width[item]),
                          int(self.budget[item]))
            if match:
                found.add((item, *match))
        return found


def align(item: np.ndarray, points: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best occurrence of ``item`` on diagonals ``low`` to ``high``.

    None if it takes more than ``budget`` edits.
    """
    begin = max(0, low)
    region, wanted = points[begin:max(0, high + len(item))].tobytes(), item.tobytes()
    exact = region.find(wanted)
    while exact > 0 and exact % item.itemsize:
        exact = region.find(wanted, exact + 1)
    if exact >= 0:
        start = begin + exact // item.itemsize
        return start, start + len(item), 0

    low, high = low - budget, high + budget
    steps = np.arange(high - low + 1)
    far = len(item) + len(steps)
    text = np.full(len(steps) + len(item), -1, np.int64)
    inside = slice(max(0, -low), max(0, min(len(text), len(points) - low)))
    text[inside] = points[low + inside.start:low + inside.stop]
    # After i letters of the item, cell j is the text up to low + i + j: least edits, and where it began.
    cost, start = np.where((low + steps >= 0) & (low + steps <= len(points)), 0, far), low + steps
    for i, letter in enumerate(item.tolist()):
        kept = cost + (text[i:i + len(steps)] != letter)
        dropped = np.append(cost[1:], far) + 1
        less = dropped < kept
        cost, start = np.where(less, dropped, kept), np.where(less, np.append(start[1:], 0), start)
        # Letters that only the text has: reached from the best cell to the left.
        ahead = cost - steps
        source = np.maximum.accumulate(np.where(ahead == np.minimum.accumulate(ahead), steps, 0))
        cost, start = ahead[source] + steps, start[source]
        if cost.min() > budget:
            return None
    ends = low + len(item) + steps
    cost = np.where(ends <= len(points), cost, far)
    best = int(np.argmin(cost))
    return (int(start[best]), int(ends[best]), int(cost[best])) if cost[best] <= budget else None


@cache
def index_of(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(items)


def find_words(points: np.ndarray, places: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """Short items that stand in the text word by word, without an edit."""
    parts = words(points, places) if index.short else []
    return [(i, int(places[parts[at][0]]), int(places[parts[at + count - 1][1] - 1]) + 1, 0)
            for count in index.counts for at in range(len(parts) - count + 1)
            for i in index.short.get(tuple(word for *_, word in parts[at:at + count]), ())]


def find_passages(text: str | None, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """Item id, start, end and edits, in code points of ``text``; long texts go window by window."""
    if not text:
        return []
    points, places = letters(text)
    exact = find_words(points, places, index)
    if not index.items:
        return sorted(exact)
    overlap = 2 * index.longest
    found = sorted({(item, at + start, at + end, edits) for at in range(0, len(points), WINDOW)
                    for item, start, end, edits in index.find(points[at:at + WINDOW + overlap])})
    # Neighbouring bands and windows may report one passage twice.
    best: list[tuple[int, int, int, int]] = []
    for passage in found:
        if best and best[-1][0] == passage[0] and passage[1] < best[-1][2]:
            best[-1] = min(best[-1], passage, key=lambda p: p[3])
        else:
            best.append(passage)
    return sorted(exact + [(index.ids[item], int(places[start]), int(places[end - 1]) + 1, edits)
                           for item, start, end, edits in best])


def leak_finder(items: list[tuple[int, str]]):
    """A column function that finds passages of ``items`` in texts."""
    block = tuple(items)

    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        index = index_of(block)
        return texts.map(lambda text: [dict(zip(("item_id", "start", "end", "edits"), found))
                                       for found in find_passages(text, index)])
    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               block_items: int = BLOCK_ITEMS) -> tuple[DataFrame, Column]:
    """``docs`` with the benchmark passages in each text, and the column that lists them.

    The benchmark (``item_id``, ``text``) is taken in blocks of about ``block_items``, each
    small enough to ship to every task; documents stay where they are.  Items with a null id
    or text, or without a letter, are ignored; those under ten letters must occur as they are,
    as whole words.  Repeated items count once, repeated documents each.  Null texts hold no
    passages.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    name = fresh_name(docs, "leaks")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(leak_finder(sorted((r["item_id"], r["text"]) for r in rows))(F.col(text)))
    return docs.withColumn(name, F.concat(*found)), F.col(name)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in any document: where it stands and how many edits it has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found, leaks = with_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline(leaks))

"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score nearly as high.

A task scores its rows against a block of anchors at a time and keeps only what can still
count: an anchor's best rows of its own label in a first pass, and in a second one, with
those known, the best rows inside each one's window of scores.  What is left is packed into
keys (anchor, descending score, id), shuffled by anchor and sorted.  A reader then walks each
anchor's scores downwards: a positive opens its window, and negatives are given out to the
windows they fall into.  No anchor's rows are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidal.llm.store import land

POSITIVES = 5
NEGATIVES = 3
# A negative scores from half to 95% of the positive.
LOWEST, HIGHEST = 50, 95
# Components are counted in steps of 1/256, so that scores are whole numbers without rounding.
STEPS = 256
# Components beyond this many steps count as so many: sums of their products stay exact.
FURTHEST = 1 << 20
# Anchors sent to all tasks at once, and rows that a task scores at once.
ANCHORS = 1024
ROWS = 512
NO_SCORE = -(1 << 62)
FOUND = "anchor_id long, score long, negative boolean, id long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class Windows:
    """What to look for: for each window its anchor's place, id and label, the range of a
    hundred times the score, and whether rows of the anchor's own label count or the others."""

    vectors: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    wanted: int


def usable(df: DataFrame, row_id: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows in which none of these, nor a component, is missing or infinite."""
    x = lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    rows = df.select(F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
                     F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.dropna().where(F.forall("vector", x))


def in_steps(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as whole steps, one per row; they are compared on their first ``width`` components."""
    steps = np.zeros((len(vectors), width))
    for row, vector in zip(steps, vectors):
        part = np.asarray(vector[:width], float)
        row[:len(part)] = part
    return np.clip(np.floor(steps * STEPS), -FURTHEST, FURTHEST)


def first_rows(window: np.ndarray, score: np.ndarray, row: np.ndarray, wanted: int) -> np.ndarray:
    """Places of each window's first ``wanted`` rows by descending score, then id; equal rows count once."""
    order = np.lexsort((row, -score, window))
    window, score, row = window[order], score[order], row[order]
    again = np.zeros(len(order), bool)
    again[1:] = (window[1:] == window[:-1]) & (score[1:] == score[:-1]) & (row[1:] == row[:-1])
    order, window = order[~again], window[~again]
    starts = np.flatnonzero(np.diff(window, prepend=-1))
    rank = np.arange(len(window)) - np.repeat(starts, np.diff(np.append(starts, len(window))))
    return order[rank < wanted]


def best_rows(wanted: Windows):
    """A step that keeps, of a task's rows, the first ones of each window."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        worst = np.full(len(wanted.place), NO_SCORE)
        for batch in batches:
            vectors = in_steps(batch["vector"], wanted.vectors.shape[1])
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for at in range(0, len(ids), ROWS):
                part = slice(at, at + ROWS)
                scores = (wanted.vectors @ vectors[part].T).astype(np.int64)[wanted.place]
                fits = (labels[part] == wanted.label[:, None]) == wanted.own_label
                fits &= (scores >= worst[:, None]) & (ids[part] != wanted.anchor[:, None])
                fits &= (100 * scores >= wanted.low[:, None]) & (100 * scores <= wanted.high[:, None])
                window, row = np.nonzero(fits)
                if not len(window):
                    continue
                found = (window, scores[window, row], ids[part][row])
                kept = tuple(map(np.concatenate, zip(kept, found)))
                first = first_rows(*kept, wanted.wanted)
                kept = tuple(values[first] for values in kept)
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(worst)) == wanted.wanted)
                lowest = np.full(len(worst), -NO_SCORE)
                np.minimum.at(lowest, kept[0], kept[1])
                worst[full] = lowest[full]
        window, score, row = kept
        yield pd.DataFrame({"anchor_id": wanted.anchor[window], "score": score, "negative": not wanted.own_label,
                            "id": row}).drop_duplicates()
    return search


def give_out(negatives: int, lowest: int, highest: int):
    """A step over rows sorted by (anchor, descending score, id) that fills the positives' windows."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, before, windows = None, None, []
        for batch in batches:
            found = []
            for row in zip(*(batch[name].tolist() for name in ("anchor_id", "score", "negative", "id"))):
                if row == before:
                    continue
                before = row
                if row[0] != anchor:
                    anchor, windows = row[0], []
                _, score, negative, row_id = row
                if not negative:
                    windows.append([row_id, score, 0])
                    continue
                for window in windows:
                    positive, most, given = window
                    if given < negatives and lowest * most <= 100 * score <= highest * most:
                        window[2] += 1
                        found.append((anchor, positive, given + 1, row_id, most, score))
            yield pd.DataFrame(found, columns=[field.split()[0] for field in RESULT.split(", ")])
    return walk


def hard_negatives(df: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, anchors: int = ANCHORS) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its ``positives`` best
    rows of its own label, among those that score from ``lowest`` to ``highest`` percent of it.

    ``is_anchor`` is a condition on the column ``id``.  Scores are inner products in steps of
    1/256 per component; of equal scores the smaller id comes first.  Rows without an id,
    label or vector, or with a component missing or infinite, take no part.  Rows that are
    equal in id and score count once.  Vectors of different lengths are compared on the
    components that both have.  Anchors are taken in blocks of about ``anchors``, so what is
    sent to the tasks does not grow with the table.
    """
    rows = land(usable(df, row_id, label, vector), "vectors")
    asked = rows.where(is_anchor)
    blocks = max(1, -(-asked.count() // anchors))
    packed = [block_pairs(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), positives, negatives,
                          lowest, highest) for block in range(blocks)]
    pairs = packed[0]
    for more in packed[1:]:
        pairs = pairs.union(more)
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
            .mapInPandas(give_out(negatives, lowest, highest), RESULT))


def block_pairs(rows: DataFrame, block: DataFrame, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """The scored pairs of one block of anchors that its windows may need."""
    found = block.toPandas().drop_duplicates("id").reset_index(drop=True)
    width = max(map(len, found["vector"]), default=0)
    vectors, ids, labels = in_steps(found["vector"], width), found["id"].to_numpy(np.int64), found["label"].to_numpy()
    every = np.arange(len(ids))
    no_limit = np.full(len(ids), NO_SCORE), np.full(len(ids), -NO_SCORE)
    own = rows.mapInPandas(best_rows(Windows(vectors, every, ids, labels, *no_limit, True, positives)), FOUND)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = land(own.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"),
                "positives")
    opened = best.toPandas()
    place = pd.Series(every, index=ids)[opened["anchor_id"]].to_numpy()
    score = opened["score"].to_numpy(np.int64)
    others = rows.mapInPandas(best_rows(Windows(vectors, place, ids[place], labels[place], lowest * score, highest * score,
                                                False, negatives)), FOUND)
    return best.union(land(others, "negatives"))
